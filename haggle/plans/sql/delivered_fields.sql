-- Every field of every record of the delivered files, headers included.
WITH cut AS (
    SELECT file_path,
        regexp_extract_all(ltrim(csv_text, chr(65279)) || chr(10), '("([^"]|"")*"|[^,\n]*?)(,|\r?\n)') AS cells
    FROM feed_files
), cells AS (
    SELECT file_path, unnest(cells) AS cell, generate_subscripts(cells, 1) AS pos FROM cut
), recorded AS (
    SELECT file_path, pos, regexp_replace(cell, '(,|\r?\n)$', '') AS field,
        count(*) FILTER (suffix(cell, chr(10))) OVER (
            PARTITION BY file_path ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record
    FROM cells
)
SELECT file_path, record, row_number() OVER (PARTITION BY file_path, record ORDER BY pos) AS place,
    nullif(if(prefix(field, '"'), replace(field[2:-2], '""', '"'), field), '') AS text
FROM recorded
QUALIFY count(*) OVER (PARTITION BY file_path, record) > 1 OR field <> ''
