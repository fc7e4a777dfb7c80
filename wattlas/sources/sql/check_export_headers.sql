WITH compared AS (
    SELECT
        *,
        (
            SELECT names FROM export_headers
            GROUP BY names ORDER BY count(*) DESC, min(file_name) LIMIT 1
        ) AS expected
    FROM export_headers
),
positions AS (
    SELECT *, CAST(unnest(range(greatest(len(names), len(expected)))) AS INTEGER) AS position
    FROM compared
),
counts AS (
    SELECT
        file_name,
        position,
        count(*) FILTER (
            content NOT IN ('', 'NaN') AND NOT is_number
                AND NOT regexp_full_match(content, ' *[+-]?[0-9]+ *')
        ) AS texts,
        bool_and(regexp_full_match(content, ' *[+-]?[0-9]+ *')) AS only_integers
    FROM line_fields
    JOIN split_lines USING (source, line_id)
    JOIN export_headers USING (file_name)
    WHERE source = 'export' AND quotes_closed AND len(fields) = len(names) AND fields[1] <> names[1]
    GROUP BY ALL
)
SELECT
    file_name,
    position,
    names[position + 1] AS header_name,
    expected[position + 1] AS expected_name,
    CASE
        WHEN header_name = expected_name THEN 'same'
        WHEN header_name IS NULL THEN 'absent'
        WHEN list_contains(expected, header_name) THEN 'moved'
        ELSE 'unknown'
    END AS status,
    CASE
        WHEN header_name IS NULL THEN NULL
        WHEN texts > 0 THEN 'string'
        WHEN only_integers THEN 'bigint'
        ELSE 'double'
    END AS inferred_type,
    if(header_name IS NULL, NULL, coalesce(texts, 0)) AS n_text
FROM positions
LEFT JOIN counts USING (file_name, position)
