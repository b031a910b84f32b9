SELECT source, title, context, price, upload_date, location, status, img_url
FROM {{judged_feed_rows}} WHERE upload_date IS NOT NULL
