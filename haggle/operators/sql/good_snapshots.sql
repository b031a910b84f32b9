-- The readable fetches of listings' own URLs, with all their attributes.
WITH listings AS (
    SELECT *, content AS context FROM {{product_page_values}} WHERE verdict = 'ok' AND num IS NOT NULL
)
SELECT * FROM {{describe_listings}}
