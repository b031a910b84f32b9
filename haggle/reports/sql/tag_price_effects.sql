WITH ratios AS (
    SELECT model, condition_tags, price / median(price) OVER (PARTITION BY model, storage_gb, month_start) AS ratio
    FROM {{described_offers}}
    WHERE month_start IS NOT NULL
)
SELECT model, tag, count(*) FILTER (list_contains(condition_tags, tag)) AS offers,
    avg(ratio) FILTER (list_contains(condition_tags, tag)) AS ratio_with,
    avg(ratio) FILTER (NOT list_contains(condition_tags, tag)) AS ratio_without
FROM ratios JOIN (SELECT DISTINCT model, unnest(condition_tags) AS tag FROM ratios) USING (model)
GROUP BY ALL
