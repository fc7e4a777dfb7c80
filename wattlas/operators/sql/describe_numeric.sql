SELECT
    column_name,
    count(value) AS n,
    avg(value) AS mean_value,
    stddev_samp(value) AS std_value,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value
FROM export_columns
LEFT JOIN (SELECT position, TRY_CAST(content AS DOUBLE) AS value FROM raw_cells) USING (position)
WHERE position = 0 OR position BETWEEN 10 AND 40
GROUP BY column_name
