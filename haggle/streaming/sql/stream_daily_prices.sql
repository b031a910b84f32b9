WITH lowest AS (
    SELECT upload_date::DATE AS post_date, model, title, content, min(price) AS price
    FROM {{described_posts}}
    WHERE upload_date IS NOT NULL AND model IS NOT NULL AND price BETWEEN 200000 AND 3000000
        AND NOT regexp_matches(content, '업체|매입|최저가|최고가')
    GROUP BY ALL
)
SELECT post_date, model, count(*) AS listings, min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price
FROM lowest
GROUP BY ALL
