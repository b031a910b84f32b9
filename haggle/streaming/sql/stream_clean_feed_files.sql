WITH postings AS {{kept_delivered_rows}}
SELECT * EXCLUDE (file_path) FROM {{prefer_postings}}
