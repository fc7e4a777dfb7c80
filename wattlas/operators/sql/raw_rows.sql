-- The typed table, with NaN turned into null and -0 into 0.
SELECT * REPLACE (
    if(isnan(res_sites), NULL, res_sites + 0) AS res_sites,
    if(isnan(res_total_mwh), NULL, res_total_mwh + 0) AS res_total_mwh,
    if(isnan(res_avg_mwh), NULL, res_avg_mwh + 0) AS res_avg_mwh,
    if(isnan(pro_sites), NULL, pro_sites + 0) AS pro_sites,
    if(isnan(pro_total_mwh), NULL, pro_total_mwh + 0) AS pro_total_mwh,
    if(isnan(pro_avg_mwh), NULL, pro_avg_mwh + 0) AS pro_avg_mwh,
    if(isnan(agri_sites), NULL, agri_sites + 0) AS agri_sites,
    if(isnan(agri_total_mwh), NULL, agri_total_mwh + 0) AS agri_total_mwh,
    if(isnan(ind_sites), NULL, ind_sites + 0) AS ind_sites,
    if(isnan(ind_total_mwh), NULL, ind_total_mwh + 0) AS ind_total_mwh,
    if(isnan(ter_sites), NULL, ter_sites + 0) AS ter_sites,
    if(isnan(ter_total_mwh), NULL, ter_total_mwh + 0) AS ter_total_mwh,
    if(isnan(other_sites), NULL, other_sites + 0) AS other_sites,
    if(isnan(other_total_mwh), NULL, other_total_mwh + 0) AS other_total_mwh,
    if(isnan(population), NULL, population + 0) AS population,
    if(isnan(collective_housing_pct), NULL, collective_housing_pct + 0) AS collective_housing_pct,
    if(isnan(main_residence_pct), NULL, main_residence_pct + 0) AS main_residence_pct,
    if(isnan(surface_lt30_pct), NULL, surface_lt30_pct + 0) AS surface_lt30_pct,
    if(isnan(surface_mid1_pct), NULL, surface_mid1_pct + 0) AS surface_mid1_pct,
    if(isnan(surface_mid2_pct), NULL, surface_mid2_pct + 0) AS surface_mid2_pct,
    if(isnan(surface_mid3_pct), NULL, surface_mid3_pct + 0) AS surface_mid3_pct,
    if(isnan(surface_80_100_pct), NULL, surface_80_100_pct + 0) AS surface_80_100_pct,
    if(isnan(surface_gt100_pct), NULL, surface_gt100_pct + 0) AS surface_gt100_pct,
    if(isnan(built_pre1919_pct), NULL, built_pre1919_pct + 0) AS built_pre1919_pct,
    if(isnan(built_1919_1945_pct), NULL, built_1919_1945_pct + 0) AS built_1919_1945_pct,
    if(isnan(built_1946_1970_pct), NULL, built_1946_1970_pct + 0) AS built_1946_1970_pct,
    if(isnan(built_1971_1990_pct), NULL, built_1971_1990_pct + 0) AS built_1971_1990_pct,
    if(isnan(built_1991_2005_pct), NULL, built_1991_2005_pct + 0) AS built_1991_2005_pct,
    if(isnan(built_2006_2010_pct), NULL, built_2006_2010_pct + 0) AS built_2006_2010_pct,
    if(isnan(built_post2011_pct), NULL, built_post2011_pct + 0) AS built_post2011_pct,
    if(isnan(electric_heating_pct), NULL, electric_heating_pct + 0) AS electric_heating_pct
)
FROM commune_year
