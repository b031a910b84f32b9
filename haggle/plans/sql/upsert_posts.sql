WITH stored AS (
    SELECT num, title, content, price, upload_date, location, status, img_url
    FROM posts JOIN url_queue USING (id)
    QUALIFY row_number() OVER (
        PARTITION BY num ORDER BY id DESC, status DESC, price, upload_date, title, content, location, img_url) = 1
), fetched AS (
    SELECT num, title, content, price, upload_date, location, status, img_url
    FROM {{good_snapshots}}
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY num)
)
SELECT fetched.* REPLACE (least(fetched.upload_date, stored.upload_date) AS upload_date),
    if(stored.num IS NULL, 'inserted', 'updated') AS action
FROM fetched LEFT JOIN stored ON fetched.num = stored.num
UNION ALL
SELECT *, 'untouched' FROM stored ANTI JOIN fetched USING (num)
