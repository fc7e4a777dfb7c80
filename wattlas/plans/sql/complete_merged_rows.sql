SELECT * EXCLUDE (revision_id)
FROM merge_revisions
WHERE COLUMNS(* EXCLUDE (revision_id)) IS NOT NULL
