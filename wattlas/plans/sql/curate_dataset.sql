WITH tidied AS (
    SELECT
        * EXCLUDE (geo_shape, geo_point),
        upper(trim(department, ' ')) AS tidy,
        arg_max(commune_code, length(commune_code)) OVER (PARTITION BY ltrim(commune_code, '0'))
            AS full_code,
        least(*COLUMNS('_sites$|_mwh$|_pct$|population')) AS lowest,
        greatest(*COLUMNS('_pct$')) AS highest_rate,
        list_count(list_value(*COLUMNS('_sites$|_mwh$|_pct$|population'))) AS n_measures
    FROM accepted_rows
    WHERE source = 'export'
),
judged AS (
    SELECT
        line_id,
        full_code,
        year,
        coalesce(d.department, t.department) AS department,
        full_code IS DISTINCT FROM commune_code OR (d.department IS NOT NULL AND (
            d.department <> t.department
                OR d.department_name IS DISTINCT FROM t.department_name
                OR d.region_code IS DISTINCT FROM t.region_code
                OR d.region_name IS DISTINCT FROM t.region_name
        )) AS repaired,
        CASE
            WHEN year IS NULL OR n_measures < 31 OR list_count([
                commune_name, commune_code, group_name, group_code, group_type, t.department,
                coalesce(d.department_name, t.department_name),
                coalesce(d.region_code, t.region_code),
                coalesce(d.region_name, t.region_name)
            ]) < 9 THEN 'incomplete'
            WHEN d.department IS NULL THEN 'unknown_department'
            WHEN lowest < 0 OR highest_rate > 100
                OR (res_sites = 0 AND res_total_mwh <> 0) OR (pro_sites = 0 AND pro_total_mwh <> 0)
                OR (agri_sites = 0 AND agri_total_mwh <> 0)
                OR (ind_sites = 0 AND ind_total_mwh <> 0)
                OR (ter_sites = 0 AND ter_total_mwh <> 0)
                OR (other_sites = 0 AND other_total_mwh <> 0)
                OR (res_sites > 0 AND abs(res_avg_mwh - res_total_mwh / res_sites) > 0.01)
                OR (pro_sites > 0 AND abs(pro_avg_mwh - pro_total_mwh / pro_sites) > 0.01)
                THEN 'inconsistent'
            ELSE 'usable'
        END AS verdict
    FROM tidied AS t
    LEFT JOIN departments AS d
        ON d.department = if(regexp_full_match(tidy, '[0-9]'), '0' || tidy, tidy)
)
SELECT
    line_id,
    CASE
        WHEN verdict IS NULL THEN 'rejected'
        WHEN verdict <> 'usable' THEN verdict
        WHEN row_number() OVER last_first = 1 THEN 'kept'
        ELSE 'superseded'
    END AS outcome,
    full_code AS commune_code,
    year,
    department,
    coalesce(repaired, false) AS repaired
FROM export_lines
LEFT JOIN judged USING (line_id)
WHERE line_no > 1
WINDOW last_first AS (
    PARTITION BY verdict, full_code, year ORDER BY file_name DESC, line_no DESC, line_id DESC
)
