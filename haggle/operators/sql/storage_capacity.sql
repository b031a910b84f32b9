SELECT id, storage_gb FROM {{described_posts}}
