-- The column names of each export file. A header with unclosed quotes has none.
WITH first_lines AS (
    SELECT file_name, regexp_replace(line_text, '^\x{FEFF}', '') || ';' AS line
    FROM export_lines
    WHERE line_no = 1
)
SELECT
    file_name,
    min(if(
        regexp_full_match(line, '(("([^"]|"")*"|[^";][^;]*|);)*'),
        list_transform(
            regexp_extract_all(line, '("(?:[^"]|"")*"|[^";][^;]*|);', 1),
            lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        ),
        []
    )) AS names
FROM first_lines
GROUP BY file_name
