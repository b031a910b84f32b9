-- Every feed row with its raw and typed values and its verdict.
WITH raw_rows AS {{feed_rows}}
SELECT * FROM {{judge_raw_rows}}
