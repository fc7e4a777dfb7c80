WITH marked AS (
    SELECT
        *,
        list_count(list_value(UNPACK(
            CAST(COLUMNS(* EXCLUDE (geo_shape, geo_point)) AS VARCHAR)
        ))) < 41 AS dropped
    FROM raw_rows
)
SELECT
    department,
    year,
    count(*) AS n_rows,
    count(*) FILTER (dropped) AS dropped_rows,
    100 * dropped_rows / n_rows AS dropped_pct,
    count(DISTINCT commune_code) AS communes,
    communes - count(DISTINCT commune_code) FILTER (NOT dropped) AS lost_communes,
    coalesce(sum(res_total_mwh) FILTER (dropped), 0) AS dropped_res_mwh
FROM marked
GROUP BY department, year
