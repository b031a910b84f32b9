WITH sightings AS (SELECT DISTINCT num, fetched_at AS seen_at FROM {{search_links}}),
waits AS (
    SELECT seen_at, (epoch_us(fetched_at) - epoch_us(seen_at)) // 1000000 AS wait
    FROM sightings ASOF LEFT JOIN product_pages ON 'https://market.example/product/' || num = url AND seen_at <= fetched_at
)
SELECT seen_at::DATE AS seen_date, count(*) AS sightings, count(wait) AS answered,
    avg(wait) AS mean_wait_seconds, max(wait) AS max_wait_seconds
FROM waits
GROUP BY ALL
