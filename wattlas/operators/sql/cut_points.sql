WITH sorted AS (
    SELECT
        metric,
        count(*) AS communes,
        count(*) // if(metric = 'population', 3, 4) AS k,
        list(value ORDER BY value) AS ascending
    FROM unpivot_metrics
    GROUP BY metric
)
SELECT
    metric,
    communes,
    ascending[1] AS min_value,
    ascending[communes] AS max_value,
    ascending[k + 1] AS cut1,
    ascending[2 * k + 1] AS cut2,
    if(metric = 'population', NULL, ascending[3 * k + 1]) AS cut3
FROM sorted
