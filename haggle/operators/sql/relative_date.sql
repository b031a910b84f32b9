SELECT url, fetched_at, age, upload_date FROM {{product_page_values}}
