SELECT * EXCLUDE (geo_shape, geo_point)
FROM commune_year
