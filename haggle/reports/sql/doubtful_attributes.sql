WITH doubted AS (
    SELECT title, context, unnest([
        CASE WHEN battery BETWEEN 0 AND 49 OR battery > 100 THEN 'battery_range' END,
        CASE WHEN storage_gb = 1024 AND NOT regexp_matches(title || ' ' || context, '(?i)테라|tb') THEN 'storage_unit' END,
        CASE WHEN title_size <> body_size THEN 'storage_conflict' END,
        CASE WHEN model_14 IS NOT NULL AND model_13 IS NOT NULL THEN 'two_families' END
    ]) AS doubt, model, storage_gb, battery
    FROM {{described_offers}}
)
SELECT * FROM doubted WHERE doubt IS NOT NULL
