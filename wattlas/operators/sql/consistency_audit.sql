WITH verdicts AS (
    SELECT
        commune_code,
        year,
        unnest([
            'negative', 'rate_over_100', 'total_without_sites', 'average_mismatch', 'surface_sum',
            'age_sum'
        ]) AS rule_name,
        unnest([
            lowest < 0,
            highest_rate > 100,
            (res_sites = 0 AND res_total_mwh <> 0) OR (pro_sites = 0 AND pro_total_mwh <> 0)
                OR (agri_sites = 0 AND agri_total_mwh <> 0)
                OR (ind_sites = 0 AND ind_total_mwh <> 0)
                OR (ter_sites = 0 AND ter_total_mwh <> 0)
                OR (other_sites = 0 AND other_total_mwh <> 0),
            (res_sites > 0 AND abs(res_avg_mwh - res_total_mwh / res_sites) > 0.01)
                OR (pro_sites > 0 AND abs(pro_avg_mwh - pro_total_mwh / pro_sites) > 0.01),
            round_even(
                surface_lt30_pct + surface_mid1_pct + surface_mid2_pct + surface_mid3_pct
                    + surface_80_100_pct + surface_gt100_pct,
                0
            ) <> 100,
            total_residences <> 100
        ]) AS broken
    FROM (
        SELECT
            *,
            least(*COLUMNS('_sites$|_mwh$|_pct$|population')) AS lowest,
            greatest(*COLUMNS('_pct$')) AS highest_rate
        FROM totalled_rows
    )
)
SELECT commune_code, year, rule_name
FROM verdicts
WHERE broken
