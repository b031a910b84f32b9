WITH described AS {{described_posts}}
SELECT id, title, 'iPhone14' AS family, model_14 AS model FROM described WHERE model_14 IS NOT NULL
UNION ALL
SELECT id, title, 'iPhone13', model_13 FROM described WHERE model_13 IS NOT NULL
