-- The typed fields of the lines that are not rejected.
SELECT
    source,
    line_id,
    file_name,
    TRY_CAST(fields[1] AS INTEGER) AS year,
    nullif(fields[2], '') AS commune_name,
    nullif(fields[3], '') AS commune_code,
    nullif(fields[4], '') AS group_name,
    nullif(fields[5], '') AS group_code,
    nullif(fields[6], '') AS group_type,
    nullif(fields[7], '') AS department_name,
    nullif(fields[8], '') AS department,
    nullif(fields[9], '') AS region_name,
    nullif(fields[10], '') AS region_code,
    numbers[11] AS res_sites,
    numbers[12] AS res_total_mwh,
    numbers[13] AS res_avg_mwh,
    numbers[14] AS pro_sites,
    numbers[15] AS pro_total_mwh,
    numbers[16] AS pro_avg_mwh,
    numbers[17] AS agri_sites,
    numbers[18] AS agri_total_mwh,
    numbers[19] AS ind_sites,
    numbers[20] AS ind_total_mwh,
    numbers[21] AS ter_sites,
    numbers[22] AS ter_total_mwh,
    numbers[23] AS other_sites,
    numbers[24] AS other_total_mwh,
    numbers[25] AS population,
    numbers[26] AS collective_housing_pct,
    numbers[27] AS main_residence_pct,
    numbers[28] AS surface_lt30_pct,
    numbers[29] AS surface_mid1_pct,
    numbers[30] AS surface_mid2_pct,
    numbers[31] AS surface_mid3_pct,
    numbers[32] AS surface_80_100_pct,
    numbers[33] AS surface_gt100_pct,
    numbers[34] AS built_pre1919_pct,
    numbers[35] AS built_1919_1945_pct,
    numbers[36] AS built_1946_1970_pct,
    numbers[37] AS built_1971_1990_pct,
    numbers[38] AS built_1991_2005_pct,
    numbers[39] AS built_2006_2010_pct,
    numbers[40] AS built_post2011_pct,
    numbers[41] AS electric_heating_pct,
    nullif(fields[42], '') AS geo_shape,
    nullif(fields[43], '') AS geo_point
FROM (
    SELECT
        *,
        list_transform(fields, lambda f: TRY_CAST(nullif(trim(f, ' '), 'NaN') AS DOUBLE)) AS numbers
    FROM checked_lines
    WHERE reason IS NULL
)
