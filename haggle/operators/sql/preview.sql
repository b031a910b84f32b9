SELECT * FROM {{enrich_listings}}
ORDER BY upload_date DESC NULLS LAST, model, feature_list, battery, price, status, location, img_url NULLS LAST
LIMIT 20
