WITH offers AS (
    SELECT *, quantile_cont(price, 0.25) OVER phones AS q1, quantile_cont(price, 0.75) OVER phones AS q3
    FROM {{build_offers}}
    WINDOW phones AS (PARTITION BY model, storage_gb)
)
SELECT title, context, model, storage_gb, price, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
    if(price < low_fence, 'low', 'high') AS side
FROM offers
WHERE price NOT BETWEEN low_fence AND high_fence
