SELECT num, site_name, keyword FROM url_queue UNION ALL SELECT * FROM {{url_records}}
