SELECT * FROM {{url_records}}
