-- Reads scan_raw_csv as raw_rows.
WITH missing AS (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (file_name))) AS '\0' FROM raw_rows
)
SELECT 'rows' AS section, 'raw' AS item, CAST(count(*) AS DOUBLE) AS value FROM raw_rows
UNION ALL SELECT 'rows', 'clean', count(*) FROM drop_incomplete_rows
UNION ALL SELECT 'rows', 'zero_share', count(*) FROM zero_share_rows
UNION ALL SELECT 'missing', * FROM missing UNPIVOT (n FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'year', CAST(year AS VARCHAR), n FROM rows_per_year
UNION ALL SELECT 'share_total', CAST(total_residences AS VARCHAR), n FROM share_total_frequencies
UNION ALL SELECT 'sector_mean', sector, finite_mean_mwh FROM sector_means
UNION ALL
SELECT 'sector_pct', sector, 100 * finite_mean_mwh / nullif(sum(finite_mean_mwh) OVER (), 0)
FROM sector_means
