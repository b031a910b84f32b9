SELECT source, file_name, title, context, price, upload_date, location, status, img_url, verdict FROM {{judged_feed_rows}}
