SELECT id, title, coalesce(model_14, 'None') AS model_14, coalesce(model_13, 'None') AS model_13 FROM {{described_posts}}
