-- The usable records of the delivered files.
WITH raw_rows AS {{csv_scan}}
SELECT title, context, price, upload_date, location, status, img_url, source, file_path
FROM {{judge_raw_rows}}
WHERE verdict = 'kept'
