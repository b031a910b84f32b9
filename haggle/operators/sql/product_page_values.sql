-- Every value that can be read from each fetch of a product page, whatever its verdict.
WITH cut AS (
    SELECT *,
        split(header_text, chr(10))[1] AS title,
        split(header_text, chr(10))[2] AS price_line,
        split(header_text, chr(10))[3] AS meta_line,
        split(article_text, '거래희망지역')[1] AS content,
        split(article_text, '거래희망지역')[2] AS location
    FROM {{product_page_fields}}
), typed AS (
    SELECT *,
        TRY_CAST(regexp_extract(url, '^https://market\.example/product/(0|-?[1-9]\d*)$', 1) AS BIGINT) AS num,
        TRY_CAST(regexp_extract(regexp_replace(price_line, '[원,]', '', 'g'), '^ *(\d+) *$', 1) AS INT) AS price,
        (badge IS NOT DISTINCT FROM '판매완료')::INT AS status,
        if(contains(meta_line, '·'), left(split_part(meta_line, '·', 1), -1), left(meta_line, -2)) AS age,
        contains(age, '전') AND contains(age, '일') AS in_days,
        TRY_CAST(regexp_extract(age, '^(\d{1,4})일', 1) AS INT) AS days_ago
    FROM cut
)
SELECT *,
    CASE WHEN in_days THEN fetched_at - to_days(days_ago)
         WHEN contains(age, '전') THEN fetched_at
         WHEN length(age) = 10 THEN try_strptime(age, ['%Y.%m.%d', '%Y-%m-%d']) END AS upload_date,
    CASE WHEN article_text IS NULL THEN 'no_article'
         WHEN meta_line IS NULL THEN 'bad_header'
         WHEN price IS NULL THEN 'bad_price'
         WHEN NOT has_image THEN 'no_image'
         WHEN in_days AND days_ago IS NULL THEN 'bad_age'
         ELSE 'ok' END AS verdict
FROM typed
