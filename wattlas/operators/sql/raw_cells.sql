-- One row per cell of the raw table, as text. Null stands for a missing value.
SELECT row_id, commune_code, year, position, column_name, cells[position + 1] AS content
FROM (
    SELECT
        row_number() OVER () AS row_id,
        commune_code,
        year,
        list_value(UNPACK(CAST(COLUMNS(*) AS VARCHAR))) AS cells
    FROM raw_rows
)
JOIN export_columns ON true
