WITH offers AS (SELECT * FROM {{build_offers}} WHERE date_precision = 'day' AND storage_gb IS NOT NULL)
SELECT own.title, own.context, own.model, own.offer_date, own.price, count(sold.price) AS comparables,
    median(sold.price) AS comparable_price, own.price / median(sold.price) AS price_ratio
FROM offers AS own
LEFT JOIN offers AS sold ON sold.status = 1 AND sold.model = own.model AND sold.storage_gb = own.storage_gb
    AND sold.grade = own.grade AND own.offer_date - sold.offer_date BETWEEN 1 AND 30
WHERE own.status = 0
GROUP BY own.title, own.context, own.model, own.offer_date, own.price
