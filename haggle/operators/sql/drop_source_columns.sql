SELECT title, context, price, upload_date, location, status, img_url, file_name FROM feed_app
