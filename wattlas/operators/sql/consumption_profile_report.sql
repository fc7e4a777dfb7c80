SELECT position, conso_band, report
FROM band_profiles
