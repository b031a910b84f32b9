WITH market AS (
    SELECT model, storage_gb, grade, median(price) AS market_price
    FROM {{build_offers}} WHERE offer_date >= DATE '2024-04-01' GROUP BY ALL HAVING count(*) >= 3
), listings AS {{kept_delivered_rows}}
SELECT title, context, price, model, storage_gb, grade, market_price, min(arrived_at) AS alerted_at
FROM {{describe_listings}} JOIN market USING (model, storage_gb, grade) JOIN feed_files USING (file_path)
WHERE status = 0 AND 100 * price <= 85 * market_price
GROUP BY ALL
