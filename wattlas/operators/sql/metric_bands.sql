-- Each commune's band for each metric.
SELECT *
FROM unpivot_metrics
JOIN band_labels USING (metric)
WHERE coalesce(value >= lower_bound, true) AND coalesce(value < upper_bound, true)
