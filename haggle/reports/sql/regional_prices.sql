WITH offers AS (
    SELECT coalesce(nullif(regexp_extract(location, '[^\s\v]+'), ''), '-') AS region, model, price,
        median(price) OVER (PARTITION BY model, storage_gb) AS expected
    FROM {{build_offers}}
)
SELECT region, count(*) AS offers, sum(price) / sum(expected) AS price_level,
    first(model ORDER BY model_offers DESC, model) AS top_model
FROM (SELECT *, count(*) OVER (PARTITION BY region, model) AS model_offers FROM offers)
GROUP BY region
