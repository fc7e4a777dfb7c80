WITH averages AS (
    SELECT department, year, sector, commune_code, avg(sites) AS sites, avg(mwh) AS mwh
    FROM sector_volumes
    GROUP BY ALL
)
SELECT
    a.department,
    a.year,
    a.sector,
    count(*) AS communes,
    sum(a.mwh) AS mwh,
    sum(b.mwh) AS mwh_before,
    sum(a.mwh) / nullif(sum(b.mwh), 0) AS mwh_ratio,
    sum(a.sites) / nullif(sum(b.sites), 0) AS sites_ratio,
    mwh_ratio / nullif(sites_ratio, 0) AS per_site_ratio
FROM averages AS a
JOIN averages AS b USING (department, sector, commune_code)
WHERE b.year = a.year - 1
GROUP BY a.department, a.year, a.sector
