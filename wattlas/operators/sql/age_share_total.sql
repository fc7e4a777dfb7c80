SELECT commune_code, year, total_residences
FROM totalled_rows
