SELECT title, context, string_agg(DISTINCT source, ',' ORDER BY source) AS sources, count(*) AS postings,
    min(price) AS min_price, max(price) AS max_price, count(*) FILTER (status = 1) > 0 AS any_sold,
    first(source ORDER BY upload_date, source) FILTER (upload_date >= '2000') AS first_source
FROM {{kept_feed_rows}}
GROUP BY title, context
HAVING count(DISTINCT source) > 1
