WITH winners AS (
    SELECT year, department, sector, count(*) AS n
    FROM dominant_sector
    GROUP BY year, department, sector, sector_ord
    QUALIFY row_number() OVER (PARTITION BY year, department ORDER BY n DESC, sector_ord) = 1
),
leaders AS (
    SELECT year, sector, department, n, count(*) OVER (PARTITION BY year, sector) AS departments_won
    FROM winners
    QUALIFY row_number() OVER (PARTITION BY year, sector ORDER BY n DESC, department) = 1
)
SELECT leaders.*, earlier.department AS previous_department
FROM leaders
LEFT JOIN leaders AS earlier ON earlier.sector = leaders.sector AND earlier.year = leaders.year - 1
