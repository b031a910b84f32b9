WITH listings AS {{dedup_listings}}
SELECT model_13 AS model, feature_list, battery, upload_date, price, status, coalesce(location, '-') AS location, img_url
FROM {{describe_listings}}
WHERE model_13 IS NOT NULL
