SELECT metric, min_value, max_value
FROM cut_points
