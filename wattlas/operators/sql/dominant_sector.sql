-- Division by zero gives an infinity or NaN here.
WITH averages AS (
    SELECT
        year, commune_code, department, res_avg_mwh, pro_avg_mwh,
        nullif(agri_total_mwh / (agri_sites + 0.0), 'NaN') AS agri_avg_mwh,
        nullif(ind_total_mwh / (ind_sites + 0.0), 'NaN') AS ind_avg_mwh,
        nullif(ter_total_mwh / (ter_sites + 0.0), 'NaN') AS ter_avg_mwh,
        nullif(other_total_mwh / (other_sites + 0.0), 'NaN') AS other_avg_mwh
    FROM analysed_rows
),
listed AS (
    SELECT
        *,
        [res_avg_mwh, pro_avg_mwh, agri_avg_mwh, ind_avg_mwh, ter_avg_mwh, other_avg_mwh] AS six
    FROM averages
)
SELECT * EXCLUDE (six)
FROM listed
JOIN sector_names ON sector_ord = list_position(six, list_max(six)) - 1
