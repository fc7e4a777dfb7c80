SELECT commune_code, year AS last_year, housing, surface_ord, age_ord, heating, population
FROM residential_features
QUALIFY row_number() OVER (
    PARTITION BY commune_code
    ORDER BY year DESC, housing DESC, surface_ord DESC, age_ord DESC, heating DESC, population DESC
) = 1
