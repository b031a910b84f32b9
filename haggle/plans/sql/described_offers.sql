-- The offers, with every intermediate attribute and the month in which each is known to lie.
WITH listings AS {{dedup_listings}}
SELECT * REPLACE (coalesce(location, '-') AS location),
    CASE WHEN upload_date >= '2000' THEN 'day' WHEN upload_date LIKE '102%' THEN 'month'
         WHEN upload_date LIKE '0023%' THEN 'year' ELSE 'unknown' END AS date_precision,
    (CASE date_precision WHEN 'day' THEN upload_date WHEN 'month' THEN '2' || upload_date[2:8] || '01'
                         WHEN 'year' THEN '2023-01-01' END)::DATE AS offer_date,
    CASE WHEN date_precision <> 'year' THEN date_trunc('month', offer_date)::DATE END AS month_start
FROM {{describe_listings}}
WHERE model IS NOT NULL
