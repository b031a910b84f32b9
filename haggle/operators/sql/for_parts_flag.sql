SELECT id, for_parts FROM {{described_posts}}
