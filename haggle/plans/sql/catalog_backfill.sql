-- The iPhone 15 has the rules of the iPhone 14, so it is found by exchanging the two numbers in the title.
WITH described AS (SELECT *, row_number() OVER () AS post FROM {{described_posts}}),
listings AS (SELECT post, translate(title, '45', '54') AS title, '' AS context FROM described),
renumbered AS (SELECT post, replace(model_14, '14', '15') AS model_15 FROM {{describe_listings}}),
by_family AS (
    SELECT unnest(['iPhone14', 'iPhone13', 'iPhone15']) AS family, id, unnest([model_14, model_13, model_15]) AS model,
        feature_list, battery, upload_date, price, status, location, img_url
    FROM described JOIN renumbered USING (post)
)
SELECT * FROM by_family WHERE model IS NOT NULL
