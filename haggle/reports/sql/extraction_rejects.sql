WITH fetches AS (
    SELECT *, max(fetched_at) FILTER (verdict = 'ok') OVER (PARTITION BY url) AS last_good_at FROM {{page_snapshots}}
)
SELECT id, num, coalesce(arg_max(verdict, fetched_at), 'no_page') AS reason, max(fetched_at) AS fetched_at, last_good_at,
    count(fetched_at) FILTER (last_good_at IS NULL OR fetched_at > last_good_at) AS failed_since
FROM url_queue LEFT JOIN fetches USING (num)
GROUP BY id, num, last_good_at
HAVING reason <> 'ok'
