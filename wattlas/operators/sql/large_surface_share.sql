SELECT commune_code, year, surface_80_100_pct + surface_gt100_pct AS large_surface_pct
FROM drop_incomplete_rows
