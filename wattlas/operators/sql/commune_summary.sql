SELECT commune_code, n_rows, last_year, conso, housing, surface_ord, age_ord, heating, population
FROM commune_mean_consumption
JOIN commune_attributes USING (commune_code)
