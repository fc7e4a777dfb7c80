SELECT * EXCLUDE (file_name, geo_shape, geo_point)
FROM scan_raw_csv
WHERE COLUMNS(* EXCLUDE (geo_shape, geo_point)) IS NOT NULL
