WITH records AS (
    SELECT file_path, record, list(coalesce(text, '') ORDER BY place) AS cells FROM {{delivered_fields}} GROUP BY ALL
), headers AS (
    SELECT file_path, arg_min(cells, record) AS header FROM records GROUP BY ALL
), shapes AS (
    SELECT file_path, header, count(*) - 1 AS records,
        count(*) FILTER (len(cells) < len(header)) AS short_records,
        count(*) FILTER (len(cells) > len(header)) AS long_records
    FROM records JOIN headers USING (file_path) GROUP BY ALL
), files AS (
    SELECT *, regexp_extract(file_path, '_([^_]*)\.csv$', 1) AS source,
        ['title', 'context', 'price', 'upload_date', 'location', 'status', 'img_url']
            || if(source = 'app', ['condition'], []) AS expected,
        row_number() OVER (ORDER BY arrived_at, file_path) AS turn
    FROM feed_files
), kept AS MATERIALIZED {{kept_delivered_rows}},
firsts AS (
    SELECT min(turn) AS turn FROM kept JOIN files USING (file_path)
    ANTI JOIN {{kept_feed_rows}} AS known ON known.title IS NOT DISTINCT FROM kept.title AND known.context = kept.context
    GROUP BY kept.title, kept.context
)
SELECT file_path, source,
    CASE WHEN header IS NULL THEN 'missing' WHEN header = expected THEN 'expected'
         WHEN list_sort(header) = list_sort(expected) THEN 'reordered' ELSE 'different' END AS header_state,
    coalesce(records, 0) AS records, coalesce(short_records, 0) AS short_records,
    coalesce(long_records, 0) AS long_records,
    (SELECT count(*) FROM kept WHERE kept.file_path = files.file_path) AS kept,
    (SELECT count(*) FROM firsts WHERE firsts.turn = files.turn) AS new_listings,
    nullif(first(file_path) OVER (PARTITION BY source, csv_text ORDER BY turn), file_path) AS copy_of
FROM files LEFT JOIN shapes USING (file_path)
