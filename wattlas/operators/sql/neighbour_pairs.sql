-- Every ordered pair of summarised communes whose outlines have a side in common.
WITH shapes AS (
    SELECT DISTINCT commune_code, if(json_valid(geo_shape), geo_shape, NULL) AS shape
    FROM commune_year
    WHERE commune_code IN (SELECT commune_code FROM commune_summary)
),
rings AS (
    SELECT
        commune_code,
        unnest(TRY_CAST(json_extract(shape, '$.coordinates') AS DOUBLE[][][])) AS ring
    FROM shapes
    WHERE json_extract_string(shape, '$.type') = 'Polygon'
),
sides AS (
    SELECT DISTINCT commune_code, least(a, b) AS low, greatest(a, b) AS high
    FROM (SELECT commune_code, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)
    WHERE a <> b
)
SELECT DISTINCT own.commune_code, other.commune_code AS other_code
FROM sides AS own
JOIN sides AS other USING (low, high)
WHERE own.commune_code <> other.commune_code
