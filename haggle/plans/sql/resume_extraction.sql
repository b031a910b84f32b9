SELECT *, 'earlier' AS origin FROM posts
UNION ALL BY NAME
SELECT *, 'resumed' AS origin FROM {{post_records}} WHERE id NOT IN (SELECT id FROM posts)
