WITH offers AS (SELECT * FROM {{build_offers}} WHERE date_precision = 'day'),
calendar AS (
    SELECT model, unnest(generate_series(min(offer_date), max(offer_date), INTERVAL 1 DAY))::DATE AS trend_date
    FROM offers GROUP BY model
)
SELECT calendar.model, trend_date,
    count(price) FILTER (trend_date - offer_date < 7) AS offers_7d,
    avg(price) FILTER (trend_date - offer_date < 7) AS mean_7d,
    count(price) AS offers_28d, median(price) AS median_28d
FROM calendar LEFT JOIN offers ON offers.model = calendar.model AND trend_date - offer_date BETWEEN 0 AND 27
GROUP BY ALL
