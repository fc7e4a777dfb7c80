SELECT
    commune_code,
    unnest(['conso', 'housing', 'heating', 'population']) AS metric,
    unnest([conso, housing, heating, population]) AS value
FROM commune_summary
