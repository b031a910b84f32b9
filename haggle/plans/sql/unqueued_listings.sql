-- The rows that a crawl adds to the queue, apart from their ids.
SELECT num, 'MarketSite' AS site_name, keyword, min(fetched_at) AS first_seen
FROM {{union_url_batches}} AS links
WHERE NOT EXISTS (FROM url_queue WHERE num = links.num AND lower(keyword) = lower(links.keyword))
GROUP BY ALL
