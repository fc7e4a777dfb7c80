WITH latest AS (
    SELECT *
    FROM dominant_sector
    QUALIFY row_number() OVER (
        PARTITION BY commune_code ORDER BY year DESC, department, sector_ord
    ) = 1
),
winners AS (
    SELECT
        sector,
        department,
        count(*) AS n,
        CAST(sum(count(*)) OVER (PARTITION BY department) AS BIGINT) AS communes
    FROM latest
    GROUP BY department, sector, sector_ord
    QUALIFY row_number() OVER (PARTITION BY department ORDER BY n DESC, sector_ord) = 1
)
SELECT *
FROM winners
QUALIFY row_number() OVER (PARTITION BY sector ORDER BY n DESC, department) = 1
