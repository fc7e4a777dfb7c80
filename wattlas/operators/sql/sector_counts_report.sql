SELECT department, report
FROM top_sector_per_department
