-- The usable postings of the four feeds.
SELECT title, context, price, upload_date, location, status, img_url, source
FROM {{judged_feed_rows}}
WHERE verdict = 'kept'
