SELECT
    commune_code, value AS conso, band_ord AS conso_ord, lower_bound, upper_bound, label
FROM metric_bands
WHERE metric = 'conso'
