WITH offers AS (SELECT *, coalesce(storage_gb || 'GB', 'unknown') AS storage FROM {{build_offers}})
SELECT coalesce(model, 'all') AS model, coalesce(storage, 'all') AS storage, coalesce(grade, 'all') AS grade,
    count(*) AS offers, quantile_cont(price, 0.25) AS p25, median(price) AS p50, quantile_cont(price, 0.75) AS p75,
    median(price) FILTER (status = 1) AS sold_p50
FROM offers
GROUP BY ROLLUP (offers.model, offers.storage, offers.grade)
HAVING count(*) > 0
