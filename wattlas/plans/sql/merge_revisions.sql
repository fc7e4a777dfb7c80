WITH deciding AS (
    SELECT *
    FROM keyed_revisions
    QUALIFY row_number() OVER (
        PARTITION BY commune_code, year ORDER BY published_at DESC, revision_id DESC
    ) = 1
)
SELECT * FROM base_rows ANTI JOIN deciding USING (commune_code, year)
UNION ALL BY NAME
SELECT * EXCLUDE (published_at, received_at, withdrawn) FROM deciding WHERE NOT withdrawn
