WITH met AS (
    SELECT
        conso_ord,
        concat_ws(
            ',',
            if(subset & 1 > 0, 'housing=' || housing_ord, NULL),
            if(subset & 2 > 0, 'surface=' || surface_ord, NULL),
            if(subset & 4 > 0, 'age=' || age_ord, NULL),
            if(subset & 8 > 0, 'heating=' || heating_ord, NULL),
            if(subset & 16 > 0, 'population=' || population_ord, NULL)
        ) AS combination
    FROM (SELECT *, unnest(range(1, 32)) AS subset FROM classify_communes)
),
rules AS (
    SELECT
        combination,
        conso_ord,
        CAST(sum(count(*)) OVER (PARTITION BY combination) AS BIGINT) AS matching,
        count(*) AS n
    FROM met
    GROUP BY combination, conso_ord
),
sizes AS (
    SELECT conso_ord, communes, sum(communes) OVER () AS total FROM band_factor_modes
)
SELECT rules.*, n / matching AS confidence, (n / matching) / (communes / total) AS lift
FROM rules
JOIN sizes USING (conso_ord)
WHERE 100 * n >= total AND 2 * n >= matching
