-- The complete rows with the rounded sum of their construction-period shares.
SELECT
    *,
    CAST(round_even(
        built_pre1919_pct + built_1919_1945_pct + built_1946_1970_pct + built_1971_1990_pct
            + built_1991_2005_pct + built_2006_2010_pct + built_post2011_pct,
        0
    ) AS BIGINT) AS total_residences
FROM drop_incomplete_rows
