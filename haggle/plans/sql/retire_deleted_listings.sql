WITH fetches AS MATERIALIZED (
    SELECT num, fetched_at, verdict, header_text
    FROM {{page_snapshots}} JOIN {{product_page_fields}} USING (url, fetched_at)
), good AS (
    SELECT num, max(fetched_at) AS last_good_at FROM fetches WHERE verdict = 'ok' GROUP BY num
), gone AS (
    SELECT num, min(fetched_at) AS gone_at FROM fetches LEFT JOIN good USING (num)
    WHERE verdict = 'no_article' AND header_text = '지워졌거나 없는 글입니다' AND coalesce(fetched_at > last_good_at, true)
    GROUP BY num
)
SELECT num, title, price, status,
    CASE WHEN gone_at IS NULL THEN 'live' WHEN status = 1 THEN 'deleted_sold' ELSE 'withdrawn' END AS state,
    last_good_at, gone_at
FROM {{upsert_posts}} LEFT JOIN good USING (num) LEFT JOIN gone USING (num)
