SELECT source, title, context, price, upload_date, location, status, img_url FROM {{feed_rows}}
