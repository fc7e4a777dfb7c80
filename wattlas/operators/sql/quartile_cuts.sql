SELECT metric, cut1, cut2, cut3
FROM cut_points
WHERE metric <> 'population'
