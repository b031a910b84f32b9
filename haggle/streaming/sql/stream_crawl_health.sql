WITH judged AS (
    SELECT DISTINCT 'search' AS kind, url, fetched_at, num IS NULL AS is_useless
    FROM search_pages LEFT JOIN {{search_links}} USING (url, fetched_at)
    UNION ALL
    SELECT 'product', url, fetched_at, verdict <> 'ok' FROM {{page_snapshots}}
)
SELECT kind, time_bucket(INTERVAL 6 HOURS, fetched_at) - to_hours(earlier) AS window_start,
    count(*) AS fetches, count(*) FILTER (is_useless) AS useless, fetches >= 10 AND 3 * useless > fetches AS alarm
FROM judged, range(0, 24, 6) AS offsets(earlier)
GROUP BY kind, window_start
