SELECT
    conso_ord,
    CAST(sum(n) FILTER (factor = 'housing') AS BIGINT) AS communes,
    max(class_ord) FILTER (is_mode AND factor = 'housing') AS housing_ord,
    max(class_ord) FILTER (is_mode AND factor = 'surface') AS surface_ord,
    max(class_ord) FILTER (is_mode AND factor = 'age') AS age_ord,
    max(class_ord) FILTER (is_mode AND factor = 'heating') AS heating_ord,
    max(class_ord) FILTER (is_mode AND factor = 'population') AS population_ord
FROM band_factor_counts
GROUP BY conso_ord
