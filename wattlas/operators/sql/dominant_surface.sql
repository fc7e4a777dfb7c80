SELECT commune_code, year, small_pct, medium_pct, large_pct, surface_ord, surface
FROM classed_rows
