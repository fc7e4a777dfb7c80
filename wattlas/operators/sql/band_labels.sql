WITH wording (metric, title, names, unit) AS (VALUES
    ('conso', 'Conso ', ['très basse', 'basse', 'modérée', 'élevée'], 'MWh'),
    ('housing', 'Taux logements coll. ', ['très bas', 'bas', 'moyen', 'élevé'], '%'),
    ('heating', 'Taux chauff. électr. ', ['très bas', 'bas', 'moyen', 'élevé'], '%'),
    ('population', 'Nb habitants ', ['bas', 'moyen', 'élevé'], '')
),
bands AS (
    SELECT
        *,
        CAST(generate_subscripts(names, 1) - 1 AS INTEGER) AS band_ord,
        [NULL, cut1, cut2, cut3, NULL] AS bounds
    FROM cut_points
    JOIN wording USING (metric)
),
printed AS (
    SELECT
        *,
        list_transform(bounds, lambda b: rtrim(rtrim(
            CAST(CAST(trunc(CAST(b AS DECIMAL(35, 10)) * 100) AS DECIMAL(35, 0)) * 0.01 AS VARCHAR),
            '0'), '.')
        ) AS texts
    FROM bands
)
SELECT
    metric,
    band_ord,
    bounds[band_ord + 1] AS lower_bound,
    bounds[band_ord + 2] AS upper_bound,
    title || names[band_ord + 1] || '('
        || concat_ws(',', '>=' || texts[band_ord + 1], '<' || texts[band_ord + 2])
        || unit || ')' AS label
FROM printed
