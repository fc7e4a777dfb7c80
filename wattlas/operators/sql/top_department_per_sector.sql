SELECT sector, department, n
FROM top_sector_per_department
QUALIFY row_number() OVER (PARTITION BY sector ORDER BY n DESC, department) = 1
