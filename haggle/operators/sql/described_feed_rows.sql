-- Every feed row with its verdict and all its attributes.
WITH listings AS {{judged_feed_rows}}
SELECT * FROM {{describe_listings}}
