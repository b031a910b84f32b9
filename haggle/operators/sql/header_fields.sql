SELECT url, fetched_at, title, price_line, meta_line FROM {{product_page_values}}
