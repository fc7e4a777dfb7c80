WITH kinds AS (
    SELECT
        position,
        content,
        CASE
            WHEN content IN ('', 'NaN') THEN 'missing'
            WHEN regexp_full_match(content, ' *[+-]?[0-9]+ *') THEN 'integer'
            WHEN is_number THEN 'decimal'
            ELSE 'text'
        END AS kind
    FROM line_fields
    JOIN split_lines USING (source, line_id)
    WHERE source = 'export' AND quotes_closed AND len(fields) = 43 AND fields[1] <> 'Année'
),
counts AS (
    SELECT
        c.position,
        column_name,
        count(*) FILTER (kind = 'missing') AS n_missing,
        count(*) FILTER (kind = 'integer') AS n_integer,
        count(*) FILTER (kind = 'decimal') AS n_decimal,
        count(*) FILTER (kind = 'text') AS n_text,
        count(*) FILTER (regexp_full_match(content, ' *[+-]?0[0-9]+ *')) AS n_zero_led
    FROM export_columns AS c
    LEFT JOIN kinds USING (position)
    GROUP BY ALL
)
SELECT
    position,
    column_name,
    CASE
        WHEN n_text > 0 THEN 'string'
        WHEN n_integer > 0 AND n_decimal = 0 AND n_missing = 0 THEN 'bigint'
        ELSE 'double'
    END AS inferred_type,
    * EXCLUDE (position, column_name)
FROM counts
