WITH patterns AS (
    SELECT
        commune_code,
        coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (content IS NULL), '')
            AS pattern,
        CAST(count(*) FILTER (content IS NULL) AS INTEGER) AS n_columns,
        bool_or(content IS NULL AND position <= 40) AS removed
    FROM raw_cells
    GROUP BY row_id, commune_code
)
SELECT pattern, n_columns, count(*) AS n_rows, count(DISTINCT commune_code) AS communes, removed
FROM patterns
GROUP BY ALL
