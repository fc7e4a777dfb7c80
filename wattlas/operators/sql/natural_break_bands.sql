WITH RECURSIVE moving AS (
    SELECT 0 AS step, cut1, cut2, cut3 FROM cut_points WHERE metric = 'conso'
    UNION ALL
    SELECT
        step + 1,
        coalesce((mean0 + mean1) / 2, cut1),
        coalesce((mean1 + mean2) / 2, cut2),
        coalesce((mean2 + mean3) / 2, cut3)
    FROM (
        SELECT
            step, cut1, cut2, cut3,
            avg(conso) FILTER (conso < cut1) AS mean0,
            avg(conso) FILTER (conso >= cut1 AND conso < cut2) AS mean1,
            avg(conso) FILTER (conso >= cut2 AND conso < cut3) AS mean2,
            avg(conso) FILTER (conso >= cut3) AS mean3
        FROM moving
        JOIN commune_summary ON step < 20
        GROUP BY ALL
    )
),
banded AS (
    SELECT
        conso,
        conso_ord,
        [cut1, cut2, cut3] AS cuts,
        CAST(len(list_filter([cut1, cut2, cut3], lambda cut: cut <= conso)) AS INTEGER) AS band_ord
    FROM band_consumption
    JOIN moving ON step = 20
)
SELECT
    band_ord,
    cuts[band_ord] AS lower_bound,
    cuts[band_ord + 1] AS upper_bound,
    count(*) AS communes,
    avg(conso) AS mean_conso,
    count(*) FILTER (conso_ord <> band_ord) AS moved_in
FROM banded
GROUP BY band_ord, cuts
