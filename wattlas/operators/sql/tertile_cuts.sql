SELECT metric, cut1, cut2
FROM cut_points
WHERE metric = 'population'
