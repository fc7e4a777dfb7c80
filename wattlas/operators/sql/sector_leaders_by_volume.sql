WITH totals AS (
    SELECT year, sector, department, sum(mwh) AS mwh
    FROM (
        SELECT year, sector, department, commune_code, avg(mwh) AS mwh
        FROM sector_volumes
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    year,
    sector,
    CAST(row_number() OVER (PARTITION BY year, sector ORDER BY mwh DESC, department) AS INTEGER)
        AS position,
    department,
    department_name,
    mwh,
    100 * mwh / nullif(sum(mwh) OVER (PARTITION BY year, sector), 0) AS share_pct
FROM totals
LEFT JOIN departments USING (department)
QUALIFY position <= 3
