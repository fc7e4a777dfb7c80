WITH summaries AS (
    SELECT
        loaded_year,
        CAST(sum(CAST(conso AS DECIMAL(38, 9))) AS DOUBLE) / count(*) AS conso,
        max([year, housing, surface_ord, age_ord, heating, population]) AS latest
    FROM residential_features
    JOIN (SELECT DISTINCT year AS loaded_year FROM residential_features) ON year <= loaded_year
    GROUP BY loaded_year, commune_code
),
sorted AS (
    SELECT
        loaded_year,
        metric,
        count(*) AS communes,
        count(*) // if(metric = 'population', 3, 4) AS k,
        list(value ORDER BY value) AS ascending
    FROM (
        SELECT
            loaded_year,
            unnest(['conso', 'housing', 'heating', 'population']) AS metric,
            unnest([conso, latest[2], latest[5], latest[6]]) AS value
        FROM summaries
    )
    GROUP BY loaded_year, metric
)
SELECT
    loaded_year,
    metric,
    communes,
    ascending[1] AS min_value,
    ascending[communes] AS max_value,
    ascending[k + 1] AS cut1,
    ascending[2 * k + 1] AS cut2,
    if(metric = 'population', NULL, ascending[3 * k + 1]) AS cut3
FROM sorted
