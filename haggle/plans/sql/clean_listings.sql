WITH postings AS (
    SELECT * FROM {{judged_feed_rows}}
    WHERE verdict = 'kept'
        AND file_name IN ('iphone14_app.csv', 'iphone14_cafe.csv', 'iphone14_site.csv', 'iphone_town.csv')
)
SELECT title, context, price, upload_date, location, status, img_url FROM {{prefer_postings}}
