WITH listings AS (
    SELECT *, content AS context FROM {{latest_snapshots}}
    WHERE num IN (SELECT num FROM {{url_records}}) AND upload_date IS NOT NULL
        AND price BETWEEN 200000 AND 3000000 AND NOT regexp_matches(content, '업체|매입|최저가|최고가')
    QUALIFY row_number() OVER (PARTITION BY title, content ORDER BY upload_date::DATE DESC, price, num) = 1
)
SELECT num, model, feature_list, battery, upload_date::DATE AS upload_date, price, status,
    coalesce(nullif(location, ''), '-') AS location, img_url
FROM {{describe_listings}}
WHERE model IS NOT NULL
