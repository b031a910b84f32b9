WITH listings AS (SELECT DISTINCT title, context, condition FROM feed_app WHERE context <> ''),
counted AS (
    SELECT coalesce(nullif(condition, ''), '-') AS declared, grade, count(*) AS listings
    FROM {{describe_listings}} GROUP BY ALL
)
SELECT *, listings / sum(listings) OVER (PARTITION BY declared) AS share FROM counted
