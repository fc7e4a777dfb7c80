WITH scored AS (
    SELECT
        conso_ord,
        commune_code,
        if(c.housing_ord = m.housing_ord, 1, 0) + if(c.surface_ord = m.surface_ord, 1, 0)
            + if(c.age_ord = m.age_ord, 1, 0) + if(c.heating_ord = m.heating_ord, 1, 0)
            + if(c.population_ord = m.population_ord, 1, 0) AS matches,
        population
    FROM classify_communes AS c
    JOIN band_factor_modes AS m USING (conso_ord)
    JOIN commune_summary USING (commune_code)
)
SELECT
    conso_ord,
    CAST(row_number() OVER (
        PARTITION BY conso_ord ORDER BY matches DESC, population DESC, commune_code
    ) AS INTEGER) AS position,
    commune_code,
    matches,
    population,
    count(*) FILTER (matches = 5) OVER (PARTITION BY conso_ord) AS full_matches
FROM scored
QUALIFY position <= 10
