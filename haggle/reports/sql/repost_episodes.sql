WITH posted AS (
    SELECT title, context, upload_date::DATE AS posted_on, min(price) AS price
    FROM {{kept_feed_rows}} WHERE upload_date >= '2000' GROUP BY ALL
), gaps AS (
    SELECT *, posted_on - lag(posted_on) OVER (PARTITION BY title, context ORDER BY posted_on) AS gap FROM posted
), episodes AS (
    SELECT *, count(*) FILTER (gap > 14) OVER (PARTITION BY title, context ORDER BY posted_on) AS episode FROM gaps
)
SELECT title, context, min(posted_on) AS first_day, max(posted_on) AS last_day, count(*) AS posting_days,
    arg_min(price, posted_on) AS first_price, arg_max(price, posted_on) AS last_price
FROM episodes
GROUP BY title, context, episode
HAVING count(*) >= 2
