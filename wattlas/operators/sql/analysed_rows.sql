-- The rows that the two analyses read. The report jobs put the rows of their files here.
SELECT *
FROM drop_incomplete_rows
