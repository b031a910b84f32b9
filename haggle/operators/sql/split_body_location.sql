SELECT url, fetched_at, content, location FROM {{product_page_values}}
