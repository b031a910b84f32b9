SELECT source, nullif(COLUMNS('^(title|context|price|upload_date|location|status|img_url)$'), '') AS '\1'
FROM {{feed_rows}}
WHERE file_name IN ('iphone14_app.csv', 'iphone14_cafe.csv', 'iphone14_site.csv', 'iphone_town.csv')
