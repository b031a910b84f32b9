SELECT url, fetched_at, price_line, price FROM {{product_page_values}}
