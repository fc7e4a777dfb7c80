-- Reads scan_clean_csv as analysed_rows.
SELECT
    department,
    n_rows,
    sector,
    n,
    department IN (SELECT department FROM top_department_per_sector) AS is_leader
FROM top_sector_per_department
JOIN (SELECT department, count(*) AS n_rows FROM analysed_rows GROUP BY ALL) USING (department)
