WITH counted AS (
    SELECT *, unnest(CASE date_precision WHEN 'day' THEN ['day', 'month', 'year'] WHEN 'month' THEN ['month', 'year']
                                         WHEN 'year' THEN ['year'] END) AS grain
    FROM {{build_offers}}
)
SELECT grain, date_trunc(grain, offer_date)::DATE AS period_start, model, count(*) AS offers,
    count(*) FILTER (status = 1) AS sold, min(price) AS min_price, max(price) AS max_price,
    avg(price) AS mean_price, median(price) AS median_price
FROM counted
GROUP BY ALL
