SELECT title, context, source, model, feature_list, storage_gb, grade, battery, offer_date, date_precision,
    price, status, location, img_url
FROM {{described_offers}}
