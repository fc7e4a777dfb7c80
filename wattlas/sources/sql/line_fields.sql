-- One row per field of every data line.
SELECT
    *,
    regexp_full_match(content, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND coalesce(isfinite(TRY_CAST(trim(content, ' ') AS DOUBLE)), false) AS is_number
FROM (
    SELECT
        source, line_id, generate_subscripts(fields, 1) - 1 AS position, unnest(fields) AS content
    FROM split_lines
)
