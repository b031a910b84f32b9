-- Types and judges the rows of a relation raw_rows, which the enclosing statement defines.
WITH marked AS (
    SELECT *, price AS raw_price, status AS raw_status, upload_date AS raw_date,
        CASE WHEN contains(upload_date, '00.00') THEN '0023.01.01'
             WHEN contains(upload_date, '00') THEN replace(replace(upload_date, '00', '01'), '20', '10')
             ELSE upload_date END AS marked_date
    FROM raw_rows
), typed AS (
    SELECT * REPLACE (
        nullif(title, '') AS title,
        nullif(context, '') AS context,
        nullif(location, '') AS location,
        nullif(img_url, '') AS img_url,
        TRY_CAST(regexp_extract(price, '^[\s\v]*([+-]?\d+)(\.\d*)?[\s\v]*$', 1) AS INT) AS price,
        TRY_CAST(regexp_extract(status, '^[\s\v]*([+-]?\d+)(\.\d*)?[\s\v]*$', 1) AS INT) AS status,
        CASE WHEN regexp_full_match(marked_date, '\d{4}\.\d\d\.\d\d')
                  AND try_strptime(marked_date, '%Y.%m.%d') IS NOT NULL
             THEN replace(marked_date, '.', '-') END AS upload_date)
    FROM marked
)
SELECT *,
    CASE WHEN upload_date IS NULL THEN 'bad_date'
         WHEN context IS NULL THEN 'no_body'
         WHEN regexp_matches(context, '업체|매입|최저가|최고가') THEN 'dealer'
         WHEN price BETWEEN 200000 AND 3000000 THEN 'kept'
         ELSE 'bad_price' END AS verdict
FROM typed
