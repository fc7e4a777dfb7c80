WITH centred AS (
    SELECT
        commune_code,
        housing_ord,
        heating_ord,
        count(*) OVER (PARTITION BY housing_ord, heating_ord) AS peers,
        conso,
        median(conso) OVER (PARTITION BY housing_ord, heating_ord) AS peer_median
    FROM classify_communes
    JOIN commune_summary USING (commune_code)
),
spread AS (
    SELECT
        *,
        median(abs(conso - peer_median)) OVER (PARTITION BY housing_ord, heating_ord) AS peer_mad
    FROM centred
)
SELECT *, 0.6745 * (conso - peer_median) / nullif(peer_mad, 0) AS score
FROM spread
WHERE abs(score) > 3.5
