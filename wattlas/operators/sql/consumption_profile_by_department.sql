WITH summary AS (
    SELECT
        department,
        commune_code,
        CAST(sum(CAST(res_avg_mwh AS DECIMAL(38, 9))) AS DOUBLE) / count(*) AS conso,
        max([
            year, collective_housing_pct, surface_ord, age_ord, electric_heating_pct, population
        ]) AS latest
    FROM classed_rows
    WHERE res_sites <> 0
    GROUP BY ALL
),
sorted AS (
    SELECT
        department,
        list_transform([1, 2, 3], lambda j: j * (count(*) // 4) + 1) AS quarters,
        list_transform([1, 2], lambda j: j * (count(*) // 3) + 1) AS thirds,
        list_sort(list(conso)) AS consos,
        list_sort(list(latest[2])) AS housings,
        list_sort(list(latest[5])) AS heatings,
        list_sort(list(latest[6])) AS populations
    FROM summary
    GROUP BY department
),
classes AS (
    SELECT
        department,
        list_select(consos, quarters) AS cuts,
        len(list_filter(cuts, lambda cut: cut <= conso)) AS conso_ord,
        unnest([1, 2, 3, 4, 5]) AS factor,
        unnest([
            len(list_filter(list_select(housings, quarters), lambda cut: cut <= latest[2])),
            latest[3],
            latest[4],
            len(list_filter(list_select(heatings, quarters), lambda cut: cut <= latest[5])),
            len(list_filter(list_select(populations, thirds), lambda cut: cut <= latest[6]))
        ]) AS class_ord
    FROM summary
    JOIN sorted USING (department)
),
counts AS (
    SELECT department, cuts, conso_ord, factor, CAST(class_ord AS INTEGER) AS class, count(*) AS n
    FROM classes
    GROUP BY ALL
)
SELECT
    department,
    CAST(conso_ord AS INTEGER) AS conso_ord,
    cuts[conso_ord] AS lower_bound,
    cuts[conso_ord + 1] AS upper_bound,
    CAST(sum(n) FILTER (factor = 1) AS BIGINT) AS communes,
    first(class ORDER BY n DESC, class) FILTER (factor = 1) AS housing_ord,
    first(class ORDER BY n DESC, class) FILTER (factor = 2) AS surface_ord,
    first(class ORDER BY n DESC, class) FILTER (factor = 3) AS age_ord,
    first(class ORDER BY n DESC, class) FILTER (factor = 4) AS heating_ord,
    first(class ORDER BY n DESC, class) FILTER (factor = 5) AS population_ord
FROM counts
GROUP BY department, cuts, conso_ord
