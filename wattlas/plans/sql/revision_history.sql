WITH listed AS (
    SELECT
        *,
        list_value(UNPACK(CAST(
            COLUMNS(* EXCLUDE (revision_id, published_at, received_at, withdrawn)) AS VARCHAR
        ))) AS cells
    FROM keyed_revisions
),
versions AS (
    SELECT
        *,
        CAST(row_number() OVER in_order AS INTEGER) AS version,
        lead(published_at) OVER in_order AS valid_to,
        lag(cells) OVER in_order AS earlier_cells,
        NOT withdrawn AND NOT lag(withdrawn) OVER in_order AS comparable,
        (SELECT list(column_name ORDER BY position) FROM export_columns) AS names
    FROM listed
    WINDOW in_order AS (PARTITION BY commune_code, year ORDER BY published_at, revision_id)
)
SELECT
    revision_id, commune_code, year, version, published_at AS valid_from, valid_to, withdrawn,
    CASE WHEN comparable THEN coalesce(array_to_string(
        list_filter(names, lambda name, i: cells[i] IS DISTINCT FROM earlier_cells[i]), ','
    ), '') END AS changed_columns
FROM versions
