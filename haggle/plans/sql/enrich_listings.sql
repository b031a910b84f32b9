SELECT model_14 AS model, feature_list, battery, upload_date, price, status, location, img_url
FROM {{described_posts}}
WHERE model_14 IS NOT NULL
