WITH queued AS (
    SELECT id, num, lower(keyword) AS keyword, count(DISTINCT lower(keyword)) OVER (PARTITION BY num) AS keywords
    FROM url_queue
)
SELECT keyword, coalesce(model, 'None') AS model, count(DISTINCT num) AS listings,
    count(DISTINCT num) FILTER (keywords = 1) AS only_here
FROM queued JOIN {{described_posts}} USING (id)
GROUP BY ALL
