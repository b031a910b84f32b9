SELECT keyword, min_price::INT AS min_price, (min_price + 499999)::INT AS max_price, page::INT AS page,
    'https://market.example/search/' || url_encode(query) || '?page=' || page
        || '&saleYn=SALE_Y&sort=RECENT_SORT&minPrice=' || min_price || '&maxPrice=' || (min_price + 499999)
        || '&productFilterType=APP' AS url
FROM search_terms, range(0, 3000000, 500000) AS bands(min_price), range(1, 126) AS numbers(page)
