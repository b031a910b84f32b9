-- The stored posts with all their attributes.
WITH listings AS (
    SELECT * REPLACE (coalesce(nullif(location, ''), '-') AS location), location AS raw_location, content AS context
    FROM posts
)
SELECT * FROM {{describe_listings}}
