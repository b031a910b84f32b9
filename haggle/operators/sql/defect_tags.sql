SELECT id, defects FROM {{described_posts}}
