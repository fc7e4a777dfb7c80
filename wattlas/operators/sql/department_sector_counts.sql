SELECT department, s.sector_ord, s.sector, count(*) FILTER (d.sector = s.sector) AS n
FROM dominant_sector AS d
JOIN sector_names AS s ON true
GROUP BY ALL
