-- Each listing's preferred row of a relation postings, which the enclosing statement defines.
SELECT * FROM postings
QUALIFY row_number() OVER (
    PARTITION BY title, context
    ORDER BY upload_date DESC, price, source, status NULLS LAST, location NULLS LAST, img_url NULLS LAST) = 1
