WITH cells AS (
    SELECT model, month_start, coalesce(storage_gb, 0) AS size, grade, count(*) AS n, avg(price) AS mean
    FROM {{described_offers}} WHERE month_start IS NOT NULL GROUP BY ALL
), months AS (
    SELECT model, month_start, lag(month_start) OVER (PARTITION BY model ORDER BY month_start) AS previous
    FROM cells GROUP BY model, month_start
), links AS (
    SELECT months.model, months.month_start, count(earlier.n) AS matched_cells,
        coalesce(sum(earlier.n * cells.mean) / sum(earlier.n * earlier.mean), 1) AS link
    FROM months JOIN cells USING (model, month_start)
    LEFT JOIN cells AS earlier ON earlier.model = months.model AND earlier.month_start = previous
        AND earlier.size = cells.size AND earlier.grade = cells.grade
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY model ORDER BY month_start) AS index_value FROM links
