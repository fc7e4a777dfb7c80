SELECT * EXCLUDE (source, line_id)
FROM accepted_rows
WHERE source = 'export'
