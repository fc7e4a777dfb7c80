SELECT
    CAST(row_number() OVER (ORDER BY sector) AS INTEGER) AS position,
    sector,
    'Département ' || department || ' (' || n || ')' AS report
FROM top_department_per_sector
