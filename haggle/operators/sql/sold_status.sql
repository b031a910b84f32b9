SELECT url, fetched_at, badge, status FROM {{product_page_values}}
