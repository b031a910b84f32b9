SELECT id, title, model_14 AS model FROM {{described_posts}} WHERE model_14 IS NOT NULL
