WITH offers AS (
    SELECT *, median(price) OVER (PARTITION BY model, storage_gb, source) AS source_median
    FROM {{build_offers}}
    WHERE storage_gb IS NOT NULL
)
SELECT model, storage_gb, count(*) AS offers,
    median(price) FILTER (source = 'app') AS app_median, median(price) FILTER (source = 'cafe') AS cafe_median,
    median(price) FILTER (source = 'site') AS site_median, median(price) FILTER (source = 'town') AS town_median,
    first(source ORDER BY source_median, source) AS cheapest_source, max(source_median) / min(source_median) AS spread
FROM offers
GROUP BY ALL
