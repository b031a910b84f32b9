WITH marked AS (
    SELECT *, [price, status] IS DISTINCT FROM lag([price, status]) OVER (PARTITION BY num ORDER BY fetched_at) AS starts
    FROM {{good_snapshots}}
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY num ORDER BY fetched_at)::INT AS version FROM marked
)
SELECT num, version, price, status, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY num ORDER BY version) AS valid_to, count(*) AS fetches
FROM numbered
GROUP BY num, version, price, status
