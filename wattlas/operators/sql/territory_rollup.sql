WITH averages AS (
    SELECT year, sector, department, group_code, commune_code, avg(sites) AS sites, avg(mwh) AS mwh
    FROM sector_volumes
    GROUP BY ALL
)
SELECT
    CASE grouping(region_code, department, group_code)
        WHEN 0 THEN 'group' WHEN 1 THEN 'department' WHEN 3 THEN 'region' ELSE 'country'
    END AS area_level,
    year, sector, region_code, department, group_code,
    count(DISTINCT commune_code) AS communes,
    sum(sites) AS sites,
    sum(mwh) AS mwh,
    sum(mwh) / nullif(sum(sites), 0) AS mwh_per_site
FROM (SELECT * FROM averages LEFT JOIN departments USING (department))
GROUP BY year, sector, ROLLUP (region_code, department, group_code)
