WITH postings AS {{kept_feed_rows}}
SELECT * FROM {{prefer_postings}}
