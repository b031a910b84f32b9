WITH latest AS (
    SELECT *, TRY_CAST(regexp_extract(age, '^\d+') AS INT) AS n, regexp_extract(age, '^\d\d?(.) 전$', 1) AS unit
    FROM {{good_snapshots}}
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY num)
)
SELECT num, title, nullif(content, '') AS context, price::VARCHAR AS price,
    CASE unit WHEN '주' THEN strftime(fetched_at - to_days(7 * n), '%Y.%m.00')
              WHEN '달' THEN strftime(fetched_at - to_months(n), '%Y.%m.00')
              WHEN '년' THEN (year(fetched_at) - n) || '.00.00'
              ELSE strftime(upload_date, '%Y.%m.%d') END AS upload_date,
    nullif(regexp_replace(location, '^\s+|\s+$', '', 'g'), '') AS location, status::VARCHAR AS status, img_url
FROM latest
