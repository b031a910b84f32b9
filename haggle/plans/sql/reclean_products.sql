WITH kept AS (
    SELECT title, context, price, upload_date, location, status, img_url, source, file_name, false AS is_delivered
    FROM {{judged_feed_rows}} WHERE verdict = 'kept'
    UNION ALL
    SELECT * REPLACE (split_part(file_path, '/', -1) AS file_path), true FROM {{kept_delivered_rows}}
)
SELECT product_number, title, context, price, upload_date, location, status, img_url,
    bool_and(is_delivered) OVER listing AS is_new
FROM kept
JOIN (VALUES (13), (14)) AS products(product_number)
    ON regexp_full_match(file_name, 'iphone(' || product_number || '_(app|cafe|site)|_town)\.csv')
WINDOW listing AS (PARTITION BY product_number, title, context)
QUALIFY row_number() OVER (listing ORDER BY upload_date DESC, price, source, status, location, img_url) = 1
