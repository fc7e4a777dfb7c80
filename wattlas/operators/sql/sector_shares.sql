SELECT
    sector,
    finite_mean_mwh AS mean_mwh,
    round_even(100 * finite_mean_mwh / nullif(sum(finite_mean_mwh) OVER (), 0), 1) AS pct
FROM sector_means
