SELECT url, fetched_at, article_text FROM {{product_page_fields}}
