SELECT url, fetched_at, meta_line, age FROM {{product_page_values}}
