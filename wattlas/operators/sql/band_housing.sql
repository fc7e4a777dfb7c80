SELECT
    commune_code, value AS housing, band_ord AS housing_ord, lower_bound, upper_bound, label
FROM metric_bands
WHERE metric = 'housing'
