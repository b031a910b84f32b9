WITH pairs AS (
    SELECT num, fetched_at, price, status, lag(price) OVER in_order AS old_price, lag(status) OVER in_order AS old_status
    FROM {{good_snapshots}}
    WINDOW in_order AS (PARTITION BY num ORDER BY fetched_at)
), changes AS (
    SELECT num, fetched_at AS changed_at, unnest([
        CASE WHEN price < old_price THEN 'price_cut' WHEN price > old_price THEN 'price_rise' END,
        CASE WHEN status > old_status THEN 'sold' WHEN status < old_status THEN 'reopened' END
    ]) AS kind, old_price, price AS new_price
    FROM pairs
)
SELECT * FROM changes WHERE kind IS NOT NULL
