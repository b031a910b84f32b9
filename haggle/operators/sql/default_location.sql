SELECT id, coalesce(nullif(location, ''), '-') AS location FROM posts
