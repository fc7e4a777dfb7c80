WITH typed AS (
    SELECT
        *,
        CASE
            WHEN position = 0 THEN 'int'
            WHEN position BETWEEN 10 AND 40 THEN 'double'
            ELSE 'string'
        END AS dtype
    FROM export_columns
)
SELECT
    'raw' AS stage,
    *,
    (SELECT count(content) FROM raw_cells WHERE position = typed.position) AS non_null,
    (SELECT count(*) FROM raw_rows) AS n_rows
FROM typed
UNION ALL
SELECT
    'clean',
    *,
    (SELECT count(*) FROM drop_incomplete_rows),
    (SELECT count(*) FROM drop_incomplete_rows)
FROM (SELECT * FROM typed WHERE position <= 40 UNION ALL SELECT 41, 'total_residences', 'bigint')
