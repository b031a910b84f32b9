SELECT feature_list, count(*) AS posts FROM {{described_posts}} GROUP BY ALL
