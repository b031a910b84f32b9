WITH by_family AS (
    SELECT unnest(['iPhone14', 'iPhone13']) AS family, id, unnest([model_14, model_13]) AS model,
        feature_list, battery, upload_date, price, status, location, img_url
    FROM (SELECT DISTINCT * FROM {{described_posts}})
)
SELECT * FROM by_family WHERE model IS NOT NULL
