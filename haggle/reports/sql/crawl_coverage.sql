SELECT keyword, min_price, count(*) FILTER (fetched_at IS NULL) AS pages_missing,
    count(DISTINCT url || fetched_at) AS fetches,
    count(fetched_at) FILTER (num IS NULL) AS empty_fetches, count(num) AS links, count(DISTINCT num) AS listings,
    max(page) FILTER (num IS NOT NULL) AS last_page, bool_or(page = 125 AND num IS NOT NULL) AS saturated
FROM {{search_grid}}
LEFT JOIN (SELECT DISTINCT url, fetched_at FROM search_pages) USING (url)
LEFT JOIN {{search_links}} USING (url, fetched_at)
GROUP BY ALL
