SELECT id, care_plan FROM {{described_posts}}
