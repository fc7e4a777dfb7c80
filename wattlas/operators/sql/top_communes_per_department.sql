WITH communes AS (
    SELECT
        department, year, commune_code,
        max(
            res_total_mwh + pro_total_mwh + agri_total_mwh + ind_total_mwh + ter_total_mwh
                + other_total_mwh
        ) AS total_mwh
    FROM drop_incomplete_rows
    GROUP BY ALL
)
SELECT
    department,
    year,
    CAST(row_number() OVER (
        PARTITION BY department, year ORDER BY total_mwh DESC, commune_code
    ) AS INTEGER) AS position,
    commune_code,
    total_mwh,
    100 * total_mwh / nullif(sum(total_mwh) OVER (PARTITION BY department, year), 0) AS share_pct
FROM communes
QUALIFY position <= 10
