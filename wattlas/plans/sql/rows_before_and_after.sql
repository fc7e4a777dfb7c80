-- The complete rows before and after the revisions, told apart by the years 0 and 1.
SELECT * REPLACE (0 AS year) FROM base_rows WHERE COLUMNS(*) IS NOT NULL
UNION ALL
SELECT * REPLACE (1 AS year) FROM complete_merged_rows
