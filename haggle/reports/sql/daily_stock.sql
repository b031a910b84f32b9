WITH snapshots AS {{good_snapshots}},
calendar AS (
    SELECT unnest(generate_series(min(fetched_at)::DATE, max(fetched_at)::DATE, INTERVAL 1 DAY))::DATE AS stock_date
    FROM snapshots
), states AS (
    SELECT * FROM calendar JOIN snapshots ON stock_date - fetched_at::DATE BETWEEN 0 AND 13
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY stock_date, num)
)
SELECT stock_date, model, count(*) AS listings, min(price) AS min_price, avg(price) AS mean_price
FROM states
WHERE status = 0 AND price BETWEEN 200000 AND 3000000 AND model IS NOT NULL
GROUP BY ALL
