WITH terms AS (
    SELECT DISTINCT title, model, unnest(regexp_extract_all(
        translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[\pL\p{Nd}]+')) AS term
    FROM {{described_feed_rows}}
    WHERE verdict = 'kept'
), counted AS (
    SELECT term, count(*) - count(model) AS missed_titles, count(model) AS matched_titles FROM terms GROUP BY term
)
SELECT row_number() OVER (ORDER BY missed_titles DESC, term)::INT AS place, *
FROM counted
WHERE missed_titles > matched_titles
QUALIFY place <= 50
