-- Six rows per complete row, with one sector's sites and MWh each.
SELECT *
FROM (
    SELECT
        year, department, group_code, commune_code,
        unnest(range(6)) AS sector_ord,
        unnest([res_sites, pro_sites, agri_sites, ind_sites, ter_sites, other_sites]) AS sites,
        unnest([
            res_total_mwh, pro_total_mwh, agri_total_mwh, ind_total_mwh, ter_total_mwh,
            other_total_mwh
        ]) AS mwh
    FROM drop_incomplete_rows
)
JOIN sector_names USING (sector_ord)
