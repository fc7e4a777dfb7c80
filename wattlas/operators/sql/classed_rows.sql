-- The analysed rows with their surface and age classes.
WITH shares AS (
    SELECT
        *,
        surface_lt30_pct AS small_pct,
        surface_mid1_pct + surface_mid2_pct + surface_mid3_pct + surface_80_100_pct AS medium_pct,
        surface_gt100_pct AS large_pct,
        built_pre1919_pct + built_1919_1945_pct + built_1946_1970_pct AS old_pct,
        built_1971_1990_pct + built_1991_2005_pct + built_2006_2010_pct AS middle_pct,
        built_post2011_pct AS recent_pct
    FROM analysed_rows
)
SELECT
    *,
    CASE
        WHEN greatest(small_pct, medium_pct, large_pct) - small_pct < 0.01 THEN 0
        WHEN greatest(small_pct, medium_pct, large_pct) - medium_pct < 0.01 THEN 1
        ELSE 2
    END AS surface_ord,
    [
        'Surfaces petites(<30m2)', 'Surfaces moyennes(>=30,<100m2)', 'Surfaces larges(>=100m2)'
    ][surface_ord + 1] AS surface,
    CASE
        WHEN greatest(old_pct, middle_pct, recent_pct) - old_pct < 0.01 THEN 0
        WHEN greatest(old_pct, middle_pct, recent_pct) - middle_pct < 0.01 THEN 1
        ELSE 2
    END AS age_ord,
    [
        'Résidences anciennes(<=1970)',
        'Résidences âge moyen(>1970, <=2010)',
        'Résidences récentes(>2010)'
    ][age_ord + 1] AS age
FROM shares
