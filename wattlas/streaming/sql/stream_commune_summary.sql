-- Reads complete_merged_rows as analysed_rows.
SELECT *
FROM commune_summary
