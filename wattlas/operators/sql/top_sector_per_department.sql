SELECT
    department,
    first(sector ORDER BY n DESC, sector_ord) AS sector,
    max(n) AS n,
    string_agg(sector || ':' || n, ',' ORDER BY sector_ord) AS report
FROM department_sector_counts
GROUP BY department
