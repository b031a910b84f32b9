SELECT coalesce(lower(keyword), '-') AS keyword,
    CASE WHEN num IS NULL THEN 'orphan' WHEN n > 1 THEN 'doubled' WHEN n = 1 THEN 'posted'
         WHEN url IS NOT NULL THEN 'waiting' ELSE 'unfetched' END AS state,
    count(*) AS ids, count(DISTINCT num) AS listings, coalesce(sum(n), 0)::BIGINT AS post_rows
FROM url_queue
LEFT JOIN (SELECT DISTINCT url FROM product_pages) ON url = 'https://market.example/product/' || num
FULL JOIN (SELECT id, count(*) AS n FROM posts GROUP BY id) USING (id)
GROUP BY ALL
