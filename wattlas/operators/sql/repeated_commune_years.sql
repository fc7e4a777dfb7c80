WITH keys AS (
    SELECT commune_code, year, count(*) AS n_rows, count(DISTINCT fields) AS n_versions
    FROM (SELECT * EXCLUDE (geo_shape, geo_point) FROM raw_rows) AS fields
    GROUP BY ALL
),
columns_compared AS (
    SELECT commune_code, year, position, column_name, count(DISTINCT [content]) > 1 AS differs
    FROM raw_cells
    WHERE position <= 40
    GROUP BY ALL
)
SELECT
    commune_code,
    year,
    n_rows,
    n_versions,
    coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (differs), '')
        AS differing_columns
FROM keys
JOIN columns_compared USING (commune_code, year)
WHERE n_rows > 1
GROUP BY ALL
