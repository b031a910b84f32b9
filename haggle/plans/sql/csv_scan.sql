WITH fields AS {{delivered_fields}},
named AS (
    SELECT *, min(record) OVER (PARTITION BY file_path) AS header FROM fields
)
SELECT body.file_path, regexp_extract(body.file_path, '_([^_]*)\.csv$', 1) AS source,
    max(body.text) FILTER (head.text = 'title') AS title,
    max(body.text) FILTER (head.text = 'context') AS context,
    max(body.text) FILTER (head.text = 'price') AS price,
    max(body.text) FILTER (head.text = 'upload_date') AS upload_date,
    max(body.text) FILTER (head.text = 'location') AS location,
    max(body.text) FILTER (head.text = 'status') AS status,
    max(body.text) FILTER (head.text = 'img_url') AS img_url,
    max(body.text) FILTER (head.text = 'condition') AS condition
FROM named AS body
JOIN fields AS head ON head.file_path = body.file_path AND head.place = body.place AND head.record = body.header
WHERE body.record > body.header
GROUP BY body.file_path, body.record
