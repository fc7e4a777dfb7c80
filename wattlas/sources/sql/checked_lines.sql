-- Every data line, with the reason why it is rejected, if there is one.
WITH first_offence AS (
    SELECT
        source,
        line_id,
        arg_min(if(content = '', 'empty_field', 'bad_number'), position) AS offence,
        arg_min(column_name, position) AS offending_column
    FROM line_fields
    JOIN export_columns USING (position)
    WHERE position <= 40 AND CASE
        WHEN content = '' THEN source = 'prepared'
        WHEN position = 0 THEN NOT regexp_full_match(content, '[0-9]{1,9}')
        WHEN position >= 10 THEN NOT (is_number OR (content = 'NaN' AND source = 'export'))
    END
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN line_text = '' THEN 'empty_line'
        WHEN NOT quotes_closed THEN 'quoting'
        WHEN if(source = 'export', len(fields) <> 43, len(fields) < 41) THEN 'field_count'
        ELSE offence
    END AS reason
FROM split_lines
LEFT JOIN first_offence USING (source, line_id)
