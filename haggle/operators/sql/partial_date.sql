SELECT source, raw_date, marked_date FROM {{judged_feed_rows}}
