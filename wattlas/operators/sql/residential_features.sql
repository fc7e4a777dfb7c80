SELECT
    commune_code, year, res_avg_mwh AS conso, collective_housing_pct AS housing,
    surface_ord, surface, age_ord, age, electric_heating_pct AS heating, population
FROM classed_rows
WHERE res_sites <> 0
