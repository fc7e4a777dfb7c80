-- One export row per commune and year: the fullest, and among those the greatest.
SELECT * EXCLUDE (n_filled)
FROM (
    SELECT *, list_count(list_value(UNPACK(CAST(COLUMNS(*) AS VARCHAR)))) AS n_filled
    FROM (SELECT * EXCLUDE (geo_shape, geo_point) FROM raw_rows)
    WHERE commune_code IS NOT NULL AND year IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY commune_code, year
    ORDER BY
        n_filled DESC,
        commune_name DESC, group_name DESC, group_code DESC, group_type DESC,
        department_name DESC, department DESC, region_name DESC, region_code DESC, res_sites DESC,
        res_total_mwh DESC, res_avg_mwh DESC, pro_sites DESC, pro_total_mwh DESC,
        pro_avg_mwh DESC, agri_sites DESC, agri_total_mwh DESC, ind_sites DESC,
        ind_total_mwh DESC, ter_sites DESC, ter_total_mwh DESC, other_sites DESC,
        other_total_mwh DESC, population DESC, collective_housing_pct DESC,
        main_residence_pct DESC, surface_lt30_pct DESC, surface_mid1_pct DESC,
        surface_mid2_pct DESC, surface_mid3_pct DESC, surface_80_100_pct DESC,
        surface_gt100_pct DESC, built_pre1919_pct DESC, built_1919_1945_pct DESC,
        built_1946_1970_pct DESC, built_1971_1990_pct DESC, built_1991_2005_pct DESC,
        built_2006_2010_pct DESC, built_post2011_pct DESC, electric_heating_pct DESC
) = 1
