SELECT keyword, min_price, page, fetched_at, slot, num FROM {{search_links}} JOIN {{search_grid}} USING (url)
