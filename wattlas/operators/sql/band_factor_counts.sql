WITH factors AS (
    SELECT
        conso_ord,
        unnest(['housing', 'surface', 'age', 'heating', 'population']) AS factor,
        unnest([4, 3, 3, 4, 3]) AS classes,
        unnest([housing_ord, surface_ord, age_ord, heating_ord, population_ord]) AS own_class
    FROM classify_communes
),
counts AS (
    SELECT conso_ord, factor, class_ord, count(*) FILTER (own_class = class_ord) AS n
    FROM (SELECT *, CAST(unnest(range(classes)) AS INTEGER) AS class_ord FROM factors)
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER (PARTITION BY conso_ord, factor ORDER BY n DESC, class_ord) = 1 AS is_mode
FROM counts
