-- The items in the result grid of each fetched search page, with the target of their first link.
WITH fetches AS (SELECT DISTINCT * FROM search_pages),
tags AS MATERIALIZED {{list_page_tags}},
results AS (
    SELECT url, fetched_at, min(pos) AS start FROM tags WHERE name = 'div' AND classes = 'w-full text' GROUP BY ALL
), grids AS (
    SELECT url, fetched_at, min(tags.pos) AS start, arg_min(tags.depth, tags.pos) AS level
    FROM tags JOIN results USING (url, fetched_at) JOIN tags AS section USING (url, fetched_at)
    WHERE section.pos = start AND tags.pos > start AND tags.depth > section.depth
        AND tags.name = 'ul' AND list_contains(split(tags.classes, ' '), 'grid')
    GROUP BY ALL
), inside AS (
    SELECT *, count(*) FILTER (name = 'li' AND NOT closing) OVER so_far AS slot
    FROM tags JOIN grids USING (url, fetched_at)
    WHERE pos > start
    WINDOW so_far AS (PARTITION BY url, fetched_at ORDER BY pos)
    QUALIFY min(depth) OVER so_far >= level
)
SELECT url, fetched_at, slot::INT AS slot, first(link ORDER BY pos) AS href,
    CASE WHEN regexp_full_match(href[10:], '\d+') THEN TRY_CAST(href[10:] AS BIGINT) END AS num
FROM inside
WHERE name = 'a' AND NOT closing
GROUP BY url, fetched_at, slot
