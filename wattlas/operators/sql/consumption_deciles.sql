WITH deciles AS (
    SELECT list_transform(range(1, 10), lambda j: ascending[j * (n // 10) + 1]) AS cuts
    FROM (SELECT list_sort(list(conso)) AS ascending, count(*) AS n FROM commune_summary)
),
banded AS (
    SELECT *, CAST(len(list_filter(cuts, lambda cut: cut <= conso)) AS INTEGER) AS band_ord
    FROM commune_summary
    JOIN deciles ON true
)
SELECT
    band_ord,
    count(*) AS communes,
    min(conso) AS min_conso,
    max(conso) AS max_conso,
    avg(conso) AS mean_conso,
    avg(housing) AS mean_housing,
    avg(heating) AS mean_heating,
    avg(population) AS mean_population,
    100 * count(*) FILTER (surface_ord = 2) / count(*) AS large_surface_pct,
    100 * count(*) FILTER (age_ord = 0) / count(*) AS old_age_pct
FROM banded
GROUP BY band_ord
