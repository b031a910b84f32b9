SELECT * EXCLUDE (source) FROM {{dedup_listings}}
