SELECT commune_code, year, old_pct, middle_pct, recent_pct, age_ord, age
FROM classed_rows
