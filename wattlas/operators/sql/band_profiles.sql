-- Each consumption band's modal classes in words.
WITH worded AS (
    SELECT
        m.conso_ord,
        c.label AS conso_band,
        m.communes,
        o.label AS housing,
        (SELECT min(surface) FROM classed_rows WHERE surface_ord = m.surface_ord) AS surface,
        (SELECT min(age) FROM classed_rows WHERE age_ord = m.age_ord) AS age,
        e.label AS heating,
        p.label AS population
    FROM band_factor_modes AS m
    JOIN band_labels AS c ON c.metric = 'conso' AND c.band_ord = m.conso_ord
    JOIN band_labels AS o ON o.metric = 'housing' AND o.band_ord = m.housing_ord
    JOIN band_labels AS e ON e.metric = 'heating' AND e.band_ord = m.heating_ord
    JOIN band_labels AS p ON p.metric = 'population' AND p.band_ord = m.population_ord
)
SELECT
    CAST(row_number() OVER (ORDER BY conso_band) AS INTEGER) AS position,
    *,
    concat_ws(chr(10) || chr(9), '', housing, surface, age, heating, population) AS report
FROM worded
