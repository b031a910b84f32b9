WITH stored AS MATERIALIZED {{dedup_listings}},
postings AS (FROM stored UNION ALL SELECT * EXCLUDE (file_path) FROM {{kept_delivered_rows}})
SELECT merged.*,
    CASE WHEN stored.context IS NULL THEN 'inserted'
         WHEN merged IS DISTINCT FROM stored THEN 'updated' ELSE 'unchanged' END AS action
FROM {{prefer_postings}} AS merged
LEFT JOIN stored ON merged.title IS NOT DISTINCT FROM stored.title AND merged.context = stored.context
