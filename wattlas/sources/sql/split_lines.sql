-- Every data line of both deliveries, with its unquoted fields.
SELECT
    *,
    regexp_full_match(line_text || ';', '(("([^"]|"")*"|[^";][^;]*|);)*') AS quotes_closed,
    list_transform(
        regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^";][^;]*|);', 1),
        lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
    ) AS fields
FROM (
    SELECT 'export' AS source, * FROM export_lines WHERE line_no > 1
    UNION ALL
    SELECT 'prepared' AS source, * FROM prepared_lines
)
