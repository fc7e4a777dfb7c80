WITH ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY year, sector ORDER BY value) AS i,
        count(*) OVER (PARTITION BY year, sector) AS n
    FROM (SELECT year, sector, commune_code, avg(mwh) AS value FROM sector_volumes GROUP BY ALL)
    WHERE value > 0
)
SELECT
    year,
    sector,
    n AS communes,
    sum(value) AS mwh,
    sum((2 * i - n - 1) * value) / (n * sum(value)) AS gini,
    100 * sum(value) FILTER (i > n - ceil(n / 100)) / sum(value) AS top_share_pct
FROM ranked
GROUP BY year, sector, n
