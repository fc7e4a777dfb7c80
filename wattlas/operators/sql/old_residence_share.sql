SELECT commune_code, year, built_pre1919_pct + built_1919_1945_pct AS old_residence_pct
FROM drop_incomplete_rows
