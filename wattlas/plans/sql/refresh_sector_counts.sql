-- Reads rows_before_and_after as analysed_rows.
WITH counts AS (
    SELECT
        department,
        s.sector_ord,
        s.sector,
        count(*) FILTER (d.sector = s.sector AND year = 0) AS n_before,
        count(*) FILTER (d.sector = s.sector AND year = 1) AS n_after
    FROM dominant_sector AS d
    JOIN sector_names AS s ON true
    GROUP BY ALL
)
SELECT
    * EXCLUDE (sector_ord),
    n_before > 0 AND row_number() OVER (
        PARTITION BY department ORDER BY n_before DESC, sector_ord
    ) = 1 AS wins_before,
    n_after > 0 AND row_number() OVER (
        PARTITION BY department ORDER BY n_after DESC, sector_ord
    ) = 1 AS wins_after
FROM counts
