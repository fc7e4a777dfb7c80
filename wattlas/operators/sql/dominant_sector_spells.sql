WITH yearly AS (
    SELECT commune_code, year, sector
    FROM dominant_sector
    GROUP BY commune_code, year, sector, sector_ord
    QUALIFY row_number() OVER (
        PARTITION BY commune_code, year ORDER BY count(*) DESC, sector_ord
    ) = 1
),
spells AS (
    SELECT commune_code, min(year) AS first_year, max(year) AS last_year, sector
    FROM (
        SELECT *, year - row_number() OVER (PARTITION BY commune_code, sector ORDER BY year) AS run
        FROM yearly
    )
    GROUP BY commune_code, sector, run
)
SELECT spells.*, yearly.sector AS previous_sector
FROM spells
LEFT JOIN yearly ON yearly.commune_code = spells.commune_code AND yearly.year = first_year - 1
