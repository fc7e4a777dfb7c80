SELECT *
FROM totalled_rows
WHERE total_residences = 0
