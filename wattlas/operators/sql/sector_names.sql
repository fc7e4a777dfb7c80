SELECT *
FROM (VALUES
    (0, 'Résidentiel'), (1, 'Professionnel'), (2, 'Agriculture'),
    (3, 'Industrie'), (4, 'Tertiaire'), (5, 'Autres')
) AS names (sector_ord, sector)
