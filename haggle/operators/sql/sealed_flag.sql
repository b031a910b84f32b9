SELECT id, sealed FROM {{described_posts}}
