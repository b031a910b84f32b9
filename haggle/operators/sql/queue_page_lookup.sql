SELECT id, num, 'https://market.example/product/' || num AS url,
    (SELECT max(fetched_at) FROM product_pages WHERE url = 'https://market.example/product/' || num) AS fetched_at
FROM url_queue
