SELECT num, keyword, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, min(page) AS best_page
FROM {{union_url_batches}}
GROUP BY ALL
