-- The tags of a relation fetches(url, fetched_at, html), which the enclosing statement defines.
-- depth counts the elements open after a tag. It leaves out p and li, the only ones that the site leaves unclosed.
WITH cut AS (
    SELECT url, fetched_at, regexp_extract_all(
        regexp_replace(html, '(?is)<script.*?</script>|<style.*?</style>|<!--.*?-->', '', 'g'), '<[^>]*>[^<]*') AS pieces
    FROM fetches
), pieces AS (
    SELECT url, fetched_at, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS pos FROM cut
), named AS (
    SELECT url, fetched_at, pos, piece LIKE '</%' AS closing,
        lower(regexp_extract(piece, '^</?(\w+)', 1)) AS name,
        regexp_extract(piece, '(?i)^[^>]*\sclass="([^"]*)"', 1) AS classes,
        nullif(regexp_extract(piece, '(?i)^[^>]*\s(href|src)=["'']([^"'']*)', 2), '') AS link,
        regexp_extract(piece, '>([^<]*)$', 1) AS text
    FROM pieces
)
SELECT *, sum(CASE WHEN name IN ('', 'p', 'li', 'br', 'img', 'meta') THEN 0 WHEN closing THEN -1 ELSE 1 END)
    OVER (PARTITION BY url, fetched_at ORDER BY pos) AS depth
FROM named
