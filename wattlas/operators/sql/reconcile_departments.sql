WITH tidied AS (
    SELECT *, upper(trim(department, ' ')) AS tidy FROM commune_year
),
compared AS (
    SELECT
        t.department,
        d.department AS matched_department,
        t.department_name <> d.department_name AS misspelt,
        lower(nfc_normalize(trim(t.department_name, ' ')))
            = lower(nfc_normalize(trim(d.department_name, ' '))) AS alike,
        t.region_code <> d.region_code AS other_region
    FROM tidied AS t
    LEFT JOIN departments AS d
        ON d.department = if(regexp_full_match(tidy, '[0-9]'), '0' || tidy, tidy)
)
SELECT
    department,
    matched_department,
    CASE
        WHEN department IS NULL THEN 'missing'
        WHEN matched_department IS NULL THEN 'unknown'
        WHEN department = matched_department THEN 'exact'
        ELSE 'repaired'
    END AS status,
    count(*) AS n_rows,
    if(matched_department IS NULL, NULL, count(*) FILTER (misspelt AND alike)) AS name_variants,
    if(matched_department IS NULL, NULL, count(*) FILTER (misspelt AND NOT alike))
        AS name_mismatches,
    if(matched_department IS NULL, NULL, count(*) FILTER (other_region)) AS region_mismatches
FROM compared
GROUP BY department, matched_department
