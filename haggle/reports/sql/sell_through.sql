WITH ranked AS (
    SELECT model, status, 1 + 5 * (rank() OVER (peers ORDER BY price) - 1) // count(*) OVER peers AS price_fifth
    FROM {{described_offers}}
    WHERE status IN (0, 1) AND month_start IS NOT NULL
    WINDOW peers AS (PARTITION BY model, storage_gb, month_start)
)
SELECT model, price_fifth::INT AS price_fifth, count(*) AS offers, count(*) FILTER (status = 1) AS sold,
    avg(status) AS sold_share
FROM ranked
GROUP BY ALL
