SELECT
    source,
    file_name,
    line_no,
    reason,
    if(reason = offence, offending_column, NULL) AS column_name,
    line_text
FROM checked_lines
WHERE reason IS NOT NULL
