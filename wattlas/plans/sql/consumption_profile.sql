-- Reads scan_clean_csv as analysed_rows.
SELECT *
FROM band_profiles
