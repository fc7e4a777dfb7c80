SELECT
    commune_code,
    count(*) AS n_rows,
    CAST(sum(CAST(conso AS DECIMAL(38, 9))) AS DOUBLE) / count(*) AS conso
FROM residential_features
GROUP BY commune_code
