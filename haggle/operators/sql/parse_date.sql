SELECT source, raw_date, upload_date,
    CASE WHEN upload_date >= '2000' THEN 'day' WHEN upload_date LIKE '102%' THEN 'month'
         WHEN upload_date LIKE '0023%' THEN 'year' ELSE 'unknown' END AS date_precision
FROM {{judged_feed_rows}}
