-- Reads scan_clean_csv as analysed_rows.
SELECT position, sector, department, n, report
FROM sector_leaders_report
JOIN top_department_per_sector USING (sector)
