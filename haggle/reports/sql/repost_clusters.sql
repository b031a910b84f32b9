WITH RECURSIVE uses AS (
    SELECT DISTINCT title, context, dense_rank() OVER (ORDER BY title, context) AS listing, img_url
    FROM {{kept_feed_rows}} WHERE NOT contains(img_url, '/static/')
), links AS (
    SELECT DISTINCT a.img_url AS photo, b.img_url AS other FROM uses AS a JOIN uses AS b USING (listing)
), reached(photo, other) USING KEY (photo) AS (
    SELECT photo, min(other) FROM links GROUP BY photo
    UNION ALL
    SELECT known.photo, min(reached.other)
    FROM reached JOIN links USING (photo) JOIN recurring.reached AS known ON known.photo = links.other
    WHERE reached.other < known.other
    GROUP BY known.photo
)
SELECT title, context, min(other) AS cluster_photo, count(*) OVER (PARTITION BY min(other)) AS cluster_size
FROM uses JOIN reached ON photo = img_url
GROUP BY title, context
QUALIFY cluster_size >= 2
