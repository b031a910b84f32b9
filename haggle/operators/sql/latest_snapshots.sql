-- Each listing's latest fetch, even a failed one.
SELECT * FROM {{page_snapshots}} WHERE num IS NOT NULL QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY num)
