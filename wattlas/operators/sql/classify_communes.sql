SELECT
    commune_code,
    max(band_ord) FILTER (metric = 'conso') AS conso_ord,
    max(band_ord) FILTER (metric = 'housing') AS housing_ord,
    surface_ord,
    age_ord,
    max(band_ord) FILTER (metric = 'heating') AS heating_ord,
    max(band_ord) FILTER (metric = 'population') AS population_ord
FROM metric_bands
JOIN commune_summary USING (commune_code)
GROUP BY ALL
