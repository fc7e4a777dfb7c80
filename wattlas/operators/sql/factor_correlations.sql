WITH pairs AS (
    SELECT
        res_avg_mwh AS conso,
        unnest(range(24, 41)) AS position,
        unnest(list_value(*COLUMNS('^population$|_pct$'))) AS value
    FROM filter_served_rows
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY position ORDER BY value)
            + (count(*) OVER (PARTITION BY position, value) - 1) / 2 AS value_rank,
        rank() OVER (PARTITION BY position ORDER BY conso)
            + (count(*) OVER (PARTITION BY position, conso) - 1) / 2 AS conso_rank
    FROM pairs
)
SELECT
    column_name,
    count(value) AS n,
    nullif(corr(value, conso), 'NaN') AS pearson,
    nullif(corr(value_rank, conso_rank), 'NaN') AS spearman
FROM export_columns
LEFT JOIN ranked USING (position)
WHERE position BETWEEN 24 AND 40
GROUP BY column_name
