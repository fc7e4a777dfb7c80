SELECT
    coalesce(successors.current_code, commune_code) AS current_code,
    year,
    count(*) AS communes,
    sum(sites) AS sites,
    sum(mwh) AS mwh,
    sum(mwh) / nullif(sum(sites), 0) AS mwh_per_site
FROM (
    SELECT commune_code, year, avg(res_sites) AS sites, avg(res_total_mwh) AS mwh
    FROM drop_incomplete_rows
    GROUP BY ALL
)
LEFT JOIN resolve_commune_successors AS successors ON old_code = commune_code
GROUP BY 1, 2
