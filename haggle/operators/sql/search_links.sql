SELECT url, fetched_at, slot, num FROM {{search_items}} WHERE num IS NOT NULL
