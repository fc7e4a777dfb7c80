WITH lines AS (
    SELECT file_name, count(*) FILTER (line_no > 1) AS data_lines FROM export_lines GROUP BY ALL
),
accepted AS (
    SELECT file_name, count(*) AS n FROM scan_raw_csv GROUP BY ALL
),
written AS (
    SELECT file_name, count(*) AS n, sum(res_total_mwh) AS mwh
    FROM scan_raw_csv
    WHERE COLUMNS(* EXCLUDE (geo_shape, geo_point)) IS NOT NULL
    GROUP BY ALL
)
SELECT
    file_name,
    data_lines,
    data_lines - coalesce(accepted.n, 0) AS rejected_lines,
    coalesce(accepted.n, 0) - coalesce(written.n, 0) AS incomplete_rows,
    coalesce(written.n, 0) AS written_rows,
    coalesce(written.mwh, 0) AS written_res_mwh
FROM lines
LEFT JOIN accepted USING (file_name)
LEFT JOIN written USING (file_name)
