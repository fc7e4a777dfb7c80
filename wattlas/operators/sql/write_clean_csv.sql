-- Writing and reading back changes nothing.
SELECT *
FROM drop_incomplete_rows
