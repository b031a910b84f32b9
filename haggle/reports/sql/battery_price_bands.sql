WITH bands AS (
    SELECT model,
        CASE WHEN battery = -1 THEN 'unknown' WHEN battery NOT BETWEEN 50 AND 100 THEN 'implausible'
             WHEN battery < 80 THEN '50-79' WHEN battery < 85 THEN '80-84' WHEN battery < 90 THEN '85-89'
             WHEN battery < 95 THEN '90-94' ELSE '95-100' END AS band,
        count(*) AS offers, median(price) AS median_price
    FROM {{build_offers}}
    WHERE grade <> 'sealed'
    GROUP BY ALL
)
SELECT model, band, offers, offers / sum(offers) OVER (PARTITION BY model) AS share, median_price,
    median_price / (SELECT median_price FROM bands AS best WHERE model = bands.model AND band = '95-100') AS price_vs_best
FROM bands
