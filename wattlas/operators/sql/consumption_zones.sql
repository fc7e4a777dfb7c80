-- Each code spreads to the greater codes that it can reach. A zone's first code reaches them all.
WITH RECURSIVE links AS (
    SELECT p.commune_code, p.other_code
    FROM neighbour_pairs AS p
    JOIN classify_communes AS own ON own.commune_code = p.commune_code
    JOIN classify_communes AS other ON other.commune_code = p.other_code
    WHERE own.conso_ord = other.conso_ord
),
reached AS (
    SELECT commune_code, commune_code AS origin FROM classify_communes
    UNION
    SELECT other_code, origin FROM reached JOIN links USING (commune_code) WHERE origin < other_code
)
SELECT
    commune_code,
    conso_ord,
    min(origin) AS zone_code,
    count(*) OVER (PARTITION BY min(origin)) AS zone_size
FROM reached
JOIN classify_communes USING (commune_code)
GROUP BY commune_code, conso_ord
