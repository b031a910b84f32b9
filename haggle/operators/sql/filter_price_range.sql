SELECT source, title, context, price, upload_date, location, status, img_url
FROM {{judged_feed_rows}} WHERE price BETWEEN 200000 AND 3000000
