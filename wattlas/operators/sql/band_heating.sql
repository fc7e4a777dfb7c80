SELECT
    commune_code, value AS heating, band_ord AS heating_ord, lower_bound, upper_bound, label
FROM metric_bands
WHERE metric = 'heating'
