WITH fetches AS (SELECT DISTINCT * FROM product_pages),
tags AS MATERIALIZED {{list_page_tags}},
titles AS (
    SELECT url, fetched_at, min(pos) AS title_pos, arg_min(depth, pos) AS title_depth
    FROM tags WHERE name = 'h1' GROUP BY ALL
), landmarks AS (
    SELECT url, fetched_at, 'article' AS part, min(pos) AS start FROM tags WHERE name = 'article' GROUP BY ALL
    UNION ALL
    SELECT url, fetched_at, 'gallery', min(pos) FROM tags
    WHERE list_contains(split(classes, ' '), 'col-span-1') GROUP BY url, fetched_at
    UNION ALL
    SELECT url, fetched_at, 'header', max(pos) FROM tags JOIN titles USING (url, fetched_at)
    WHERE pos < title_pos AND depth = title_depth - 2 AND NOT closing AND name NOT IN ('', 'p', 'li', 'br', 'img', 'meta')
    GROUP BY url, fetched_at
), inside AS (
    SELECT tags.*, part FROM tags JOIN landmarks USING (url, fetched_at)
    WHERE pos >= start
    WINDOW so_far AS (PARTITION BY url, fetched_at, part ORDER BY pos)
    QUALIFY min(depth) OVER so_far = first(depth) OVER so_far
), galleries AS (
    SELECT url, fetched_at, bool_or(name = 'img') AS has_image,
        replace(first(link ORDER BY pos) FILTER (name = 'img'), '&amp;', '&') AS src,
        min(pos) FILTER (list_contains(split(classes, ' '), 'absolute')) AS badge_pos
    FROM inside WHERE part = 'gallery' GROUP BY ALL
), badges AS (
    SELECT tags.*, 'badge' AS part FROM tags JOIN galleries USING (url, fetched_at)
    WHERE pos >= badge_pos
    WINDOW so_far AS (PARTITION BY url, fetched_at ORDER BY pos)
    QUALIFY min(depth) OVER so_far = first(depth) OVER so_far
), joined AS (
    SELECT url, fetched_at, part, string_agg(
        if(name IN ('a', 'b', 'img', 'span'), '', chr(10)) || regexp_replace(text, '[\s\xa0]|&nbsp;', ' ', 'g'),
        '' ORDER BY pos) AS text
    FROM (FROM inside UNION ALL FROM badges) GROUP BY ALL
), texts AS (
    SELECT url, fetched_at, part,
        trim(regexp_replace(regexp_replace(text, ' +', ' ', 'g'), '[ \n]*\n[ \n]*', chr(10), 'g'), ' ' || chr(10))
            .replace('&middot;', '·').replace('&copy;', '©').replace('&quot;', '"')
            .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&') AS text
    FROM joined
)
SELECT url, fetched_at,
    max(text) FILTER (part = 'article') AS article_text,
    max(text) FILTER (part = 'header') AS header_text,
    coalesce(has_image, false) AS has_image,
    CASE WHEN src LIKE '//%' THEN 'https:' WHEN src LIKE '/%' THEN 'https://market.example' ELSE '' END || src AS img_url,
    max(text) FILTER (part = 'badge') AS badge
FROM fetches LEFT JOIN galleries USING (url, fetched_at) LEFT JOIN texts USING (url, fetched_at)
GROUP BY ALL
