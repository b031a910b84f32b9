SELECT coalesce(source, 'all') AS source, coalesce(file_name, 'all') AS file_name, count(*) AS raw_rows,
    count(*) FILTER (verdict = 'bad_date') AS bad_date, count(*) FILTER (verdict = 'no_body') AS no_body,
    count(*) FILTER (verdict = 'dealer') AS dealer, count(*) FILTER (verdict = 'bad_price') AS bad_price,
    count(*) FILTER (verdict = 'kept') AS kept,
    count(DISTINCT [title, context]) FILTER (verdict = 'kept') AS listings,
    count(DISTINCT [title, context]) FILTER (verdict = 'kept' AND model IS NOT NULL) AS classified
FROM {{described_feed_rows}} AS judged
GROUP BY GROUPING SETS ((judged.source, judged.file_name), ())
