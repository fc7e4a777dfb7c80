SELECT
    own.commune_code,
    own.conso,
    count(other.conso) AS neighbours,
    avg(other.conso) AS neighbour_conso,
    own.conso / nullif(avg(other.conso), 0) AS conso_ratio
FROM commune_summary AS own
LEFT JOIN neighbour_pairs USING (commune_code)
LEFT JOIN commune_summary AS other ON other.commune_code = other_code
GROUP BY own.commune_code, own.conso
