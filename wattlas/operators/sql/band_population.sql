SELECT
    commune_code, value AS population, band_ord AS population_ord, lower_bound, upper_bound, label
FROM metric_bands
WHERE metric = 'population'
