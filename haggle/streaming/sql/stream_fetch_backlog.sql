SELECT num, last_seen, last_good_at, if(last_good_at IS NULL, 'never_read', 'stale') AS reason
FROM (SELECT num, max(fetched_at) AS last_seen FROM {{search_links}} GROUP BY num)
LEFT JOIN (SELECT num, max(fetched_at) AS last_good_at FROM {{good_snapshots}} GROUP BY num) USING (num)
WHERE last_good_at IS NULL OR last_good_at < last_seen - INTERVAL 24 HOURS
