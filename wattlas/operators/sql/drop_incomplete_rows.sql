SELECT * EXCLUDE (geo_shape, geo_point)
FROM raw_rows
WHERE COLUMNS(* EXCLUDE (geo_shape, geo_point)) IS NOT NULL
