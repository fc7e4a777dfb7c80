SELECT * EXCLUDE (department, sector_ord, sector)
FROM dominant_sector
