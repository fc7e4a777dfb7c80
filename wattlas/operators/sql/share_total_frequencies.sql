SELECT
    CAST(row_number() OVER (ORDER BY count(*) DESC, total_residences) AS INTEGER) AS position,
    total_residences,
    count(*) AS n
FROM totalled_rows
GROUP BY total_residences
