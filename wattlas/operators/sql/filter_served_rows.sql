SELECT *
FROM drop_incomplete_rows
WHERE res_sites <> 0
