WITH yearly AS (
    SELECT
        year,
        commune_code,
        CAST(sum(CAST(conso AS DECIMAL(38, 9))) AS DOUBLE) / count(*) AS conso
    FROM residential_features
    GROUP BY year, commune_code
),
cuts AS (
    SELECT year, list_select(ascending, [k + 1, 2 * k + 1, 3 * k + 1]) AS cuts
    FROM (
        SELECT year, list_sort(list(conso)) AS ascending, count(*) // 4 AS k
        FROM yearly
        GROUP BY year
    )
),
banded AS (
    SELECT
        year,
        commune_code,
        CAST(len(list_filter(cuts.cuts, lambda cut: cut <= conso)) AS INTEGER) AS band
    FROM yearly
    JOIN cuts USING (year)
)
SELECT
    a.year,
    b.band AS from_ord,
    a.band AS to_ord,
    count(*) AS communes,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY a.year, b.band) AS pct
FROM banded AS a
JOIN banded AS b ON b.commune_code = a.commune_code AND b.year = a.year - 1
GROUP BY a.year, b.band, a.band
