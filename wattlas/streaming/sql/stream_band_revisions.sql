SELECT DISTINCT
    revision_id, commune_code, year, published_at, res_avg_mwh,
    conso_ord AS stored_ord,
    CAST(len(list_filter([cut1, cut2, cut3], lambda cut: cut <= res_avg_mwh)) AS INTEGER) AS new_ord
FROM commune_revisions
LEFT JOIN classify_communes USING (commune_code)
LEFT JOIN cut_points ON metric = 'conso'
WHERE NOT withdrawn AND commune_code IS NOT NULL
    AND NOT isnan(res_sites) AND NOT isnan(res_avg_mwh) AND res_sites <> 0
    AND stored_ord IS DISTINCT FROM new_ord
