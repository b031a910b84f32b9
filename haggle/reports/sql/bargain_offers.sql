WITH priced AS (
    SELECT *, median(price) OVER peers AS market_price, count(*) OVER peers AS peer_count
    FROM {{described_offers}}
    WHERE month_start IS NOT NULL AND storage_gb IS NOT NULL
    WINDOW peers AS (PARTITION BY model, storage_gb, grade, month_start)
)
SELECT model, month_start,
    row_number() OVER (PARTITION BY model, month_start ORDER BY price - market_price, price, title, context)::INT AS place,
    title, context, price, market_price, market_price - price AS saving
FROM priced
WHERE status = 0 AND peer_count >= 3 AND price < market_price
QUALIFY place <= 10
