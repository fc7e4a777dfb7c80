SELECT * EXCLUDE (source, line_id, geo_shape, geo_point)
FROM accepted_rows
WHERE source = 'prepared'
