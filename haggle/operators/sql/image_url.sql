SELECT url, fetched_at, has_image, img_url FROM {{product_page_fields}}
