-- Reads prepare_dataset as analysed_rows.
SELECT 'sector' AS analysis, position, sector AS heading, report FROM sector_leaders_report
UNION ALL
SELECT 'conso', position, conso_band, report FROM consumption_profile_report
