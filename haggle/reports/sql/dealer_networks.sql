WITH RECURSIVE mentions AS (
    SELECT DISTINCT context, unnest(regexp_extract_all(context, 'https://chat\.example/o/[0-9a-z]+')) AS contact,
        regexp_matches(context, '업체|매입|최저가|최고가') AS flagged
    FROM {{feed_rows}}
), links AS (
    SELECT DISTINCT a.contact, b.contact AS other FROM mentions AS a JOIN mentions AS b USING (context)
), reached(contact, other) AS (
    FROM links UNION SELECT reached.contact, links.other FROM reached JOIN links ON links.contact = reached.other
)
SELECT network, count(DISTINCT contact) AS contacts, count(DISTINCT context) FILTER (flagged) AS flagged_bodies,
    count(DISTINCT context) FILTER (NOT flagged) AS hidden_bodies
FROM mentions JOIN (SELECT contact, min(other) AS network FROM reached GROUP BY contact) USING (contact)
GROUP BY network
HAVING flagged_bodies > 0
