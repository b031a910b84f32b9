SELECT id, tags, feature_list FROM {{described_posts}}
