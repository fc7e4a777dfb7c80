WITH layouts AS (
    SELECT
        file_name,
        len(names) AS n_names,
        list_transform([
            'Année', 'Commune', 'Code de la commune', 'Groupement', 'Code du groupement',
            'Type du groupement', 'Libellé du département', 'Département', 'Libellé de la région',
            'Région', 'Nb sites Résidentiel', 'Conso totale Résidentiel (MWh)',
            'Conso moyenne Résidentiel (MWh)', 'Nb sites Professionnel',
            'Conso totale Professionnel (MWh)', 'Conso moyenne Professionnel (MWh)',
            'Nb sites Agriculture', 'Conso totale Agriculture (MWh)', 'Nb sites Industrie',
            'Conso totale Industrie (MWh)', 'Nb sites Tertiaire', 'Conso totale Tertiaire (MWh)',
            'Nb sites Secteur non affecté', 'Conso totale Secteur non affecté (MWh)', 'Habitants',
            'Logements collectifs (%)', 'Résidences principales (%)',
            'Superficie des logements < 30 m2', 'Superficie des logements 30 à 45 m2',
            'Superficie des logements 45 à 60 m2', 'Superficie des logements 60 à 80 m2',
            'Superficie des logements 80 à 100 m2', 'Superficie des logements > 100 m2',
            'Résidences principales avant 1919', 'Résidences principales de 1919 à 1945',
            'Résidences principales de 1946 à 1970', 'Résidences principales de 1971 à 1990',
            'Résidences principales de 1991 à 2005', 'Résidences principales de 2006 à 2010',
            'Résidences principales après 2011', 'Chauffage électrique (%)'
        ], lambda name: list_position(names, name)) AS positions
    FROM export_headers
),
placed AS (
    SELECT
        line_id,
        coalesce(list_count(positions) = 41, false) AS has_all_names,
        quotes_closed AND len(fields) = n_names AS fits_header,
        list_transform(positions, lambda position: fields[position]) AS found
    FROM split_lines
    LEFT JOIN layouts USING (file_name)
    WHERE source = 'export'
),
checked AS (
    SELECT
        *,
        has_all_names AND fits_header AND regexp_full_match(found[1], '[0-9]{0,9}')
            AND list_bool_and(list_transform(found[11:], lambda f: f IN ('', 'NaN') OR (
                regexp_full_match(f, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND coalesce(isfinite(TRY_CAST(trim(f, ' ') AS DOUBLE)), false)
            ))) AS is_readable,
        if(is_readable, found, []) AS picked,
        list_transform(picked, lambda f: TRY_CAST(nullif(trim(f, ' '), 'NaN') AS DOUBLE)) AS numbers
    FROM placed
)
SELECT
    line_id,
    CASE
        WHEN NOT has_all_names THEN 'bad_header'
        WHEN NOT is_readable THEN 'rejected'
        WHEN list_contains(picked, '') OR list_contains(picked[11:], 'NaN') THEN 'incomplete'
        ELSE 'kept'
    END AS outcome,
    CAST(nullif(picked[1], '') AS INTEGER) AS year,
    nullif(picked[2], '') AS commune_name,
    nullif(picked[3], '') AS commune_code,
    nullif(picked[4], '') AS group_name,
    nullif(picked[5], '') AS group_code,
    nullif(picked[6], '') AS group_type,
    nullif(picked[7], '') AS department_name,
    nullif(picked[8], '') AS department,
    nullif(picked[9], '') AS region_name,
    nullif(picked[10], '') AS region_code,
    numbers[11] AS res_sites,
    numbers[12] AS res_total_mwh,
    numbers[13] AS res_avg_mwh,
    numbers[14] AS pro_sites,
    numbers[15] AS pro_total_mwh,
    numbers[16] AS pro_avg_mwh,
    numbers[17] AS agri_sites,
    numbers[18] AS agri_total_mwh,
    numbers[19] AS ind_sites,
    numbers[20] AS ind_total_mwh,
    numbers[21] AS ter_sites,
    numbers[22] AS ter_total_mwh,
    numbers[23] AS other_sites,
    numbers[24] AS other_total_mwh,
    numbers[25] AS population,
    numbers[26] AS collective_housing_pct,
    numbers[27] AS main_residence_pct,
    numbers[28] AS surface_lt30_pct,
    numbers[29] AS surface_mid1_pct,
    numbers[30] AS surface_mid2_pct,
    numbers[31] AS surface_mid3_pct,
    numbers[32] AS surface_80_100_pct,
    numbers[33] AS surface_gt100_pct,
    numbers[34] AS built_pre1919_pct,
    numbers[35] AS built_1919_1945_pct,
    numbers[36] AS built_1946_1970_pct,
    numbers[37] AS built_1971_1990_pct,
    numbers[38] AS built_1991_2005_pct,
    numbers[39] AS built_2006_2010_pct,
    numbers[40] AS built_post2011_pct,
    numbers[41] AS electric_heating_pct
FROM checked
