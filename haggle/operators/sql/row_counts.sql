SELECT (SELECT count(*) FROM {{feed_rows}}) AS raw_rows_count, count(*) AS filtered_rows_count FROM {{dedup_listings}}
