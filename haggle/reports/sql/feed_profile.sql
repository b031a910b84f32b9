WITH columns AS (
    SELECT unnest(['title', 'context', 'price', 'upload_date', 'location', 'status', 'img_url']) AS column_name
), counted AS (
    SELECT source, column_name, text, count(*) AS n
    FROM {{union_sources}} UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (source))))
    GROUP BY ALL
)
SELECT source, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (regexp_full_match(text, ' *')), 0)::BIGINT AS blank_count,
    count(text) AS distinct_count, max(length(text))::INT AS max_length,
    first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_count
FROM (SELECT unnest(['app', 'cafe', 'site', 'town']) AS source, column_name FROM columns)
LEFT JOIN counted USING (source, column_name)
GROUP BY ALL
