WITH ratios AS (
    SELECT
        unnest(range(6)) AS sector_ord,
        unnest([res_avg_mwh, pro_avg_mwh, agri_avg_mwh, ind_avg_mwh, ter_avg_mwh, other_avg_mwh])
            AS ratio
    FROM sector_averages
)
SELECT
    sector,
    count(*) FILTER (isfinite(ratio)) AS finite_rows,
    count(*) FILTER (isinf(ratio)) AS infinite_rows,
    nullif(avg(ratio), 'NaN') AS mean_mwh,
    avg(ratio) FILTER (isfinite(ratio)) AS finite_mean_mwh
FROM sector_names
LEFT JOIN ratios USING (sector_ord)
GROUP BY sector
