-- Reads scan_clean_csv as analysed_rows.
SELECT 'sector-output' AS result_table, count(*) AS entries FROM sector_counts_report
UNION ALL SELECT 'sector-output-final', count(*) FROM sector_leaders_report
UNION ALL SELECT 'conso-output', count(*) FROM commune_summary
UNION ALL SELECT 'conso-output-minmax', count(*) FROM cut_points
UNION ALL SELECT 'conso-output-final', count(*) FROM consumption_profile_report
