SELECT DISTINCT href, num FROM {{search_items}} WHERE href IS NOT NULL
