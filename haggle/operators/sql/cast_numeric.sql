SELECT source, raw_price, raw_status, price, status FROM {{judged_feed_rows}}
