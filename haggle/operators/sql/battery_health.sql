SELECT id, battery FROM {{described_posts}}
