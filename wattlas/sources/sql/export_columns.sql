-- The 43 columns of an export line, in order.
SELECT CAST(generate_subscripts(names, 1) - 1 AS INTEGER) AS position, unnest(names) AS column_name
FROM (SELECT [
    'year', 'commune_name', 'commune_code', 'group_name', 'group_code', 'group_type',
    'department_name', 'department', 'region_name', 'region_code', 'res_sites', 'res_total_mwh',
    'res_avg_mwh', 'pro_sites', 'pro_total_mwh', 'pro_avg_mwh', 'agri_sites', 'agri_total_mwh',
    'ind_sites', 'ind_total_mwh', 'ter_sites', 'ter_total_mwh', 'other_sites', 'other_total_mwh',
    'population', 'collective_housing_pct', 'main_residence_pct', 'surface_lt30_pct',
    'surface_mid1_pct', 'surface_mid2_pct', 'surface_mid3_pct', 'surface_80_100_pct',
    'surface_gt100_pct', 'built_pre1919_pct', 'built_1919_1945_pct', 'built_1946_1970_pct',
    'built_1971_1990_pct', 'built_1991_2005_pct', 'built_2006_2010_pct', 'built_post2011_pct',
    'electric_heating_pct', 'geo_shape', 'geo_point'
] AS names)
