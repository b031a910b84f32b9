WITH lives AS (
    SELECT *, min(fetched_at) FILTER (status = 1) OVER listing AS sold_at, max(fetched_at) OVER listing AS last_seen
    FROM {{good_snapshots}}
    WINDOW listing AS (PARTITION BY num)
    QUALIFY fetched_at = min(fetched_at) OVER listing
), ends AS (
    SELECT model, ((epoch_us(coalesce(sold_at, last_seen)) - epoch_us(fetched_at)) // 86400000000)::INT AS days,
        count(sold_at) AS sold, count(*) - count(sold_at) AS censored
    FROM lives
    WHERE status = 0 AND price BETWEEN 200000 AND 3000000 AND model IS NOT NULL
    GROUP BY ALL
), risks AS (
    SELECT model, days, sum(sold + censored) OVER (PARTITION BY model ORDER BY days DESC)::BIGINT AS at_risk, sold, censored
    FROM ends
)
SELECT *, product(1 - sold / at_risk) OVER (PARTITION BY model ORDER BY days) AS unsold_share FROM risks
