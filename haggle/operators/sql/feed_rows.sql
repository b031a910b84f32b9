-- The raw rows of the four feeds with their source.
SELECT 'app' AS source, * FROM feed_app
UNION ALL BY NAME SELECT 'cafe' AS source, * FROM feed_cafe
UNION ALL BY NAME SELECT 'site' AS source, * FROM feed_site
UNION ALL BY NAME SELECT 'town' AS source, * FROM feed_town
