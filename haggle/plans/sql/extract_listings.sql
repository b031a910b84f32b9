SELECT * FROM {{post_records}}
