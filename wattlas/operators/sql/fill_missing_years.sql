WITH around AS (
    SELECT
        commune_code,
        calendar.year,
        max([seen.year, seen.conso]) FILTER (seen.year <= calendar.year) AS earlier,
        min([seen.year, seen.conso]) FILTER (seen.year >= calendar.year) AS later
    FROM yearly_consumption AS seen
    JOIN (SELECT DISTINCT year FROM yearly_consumption) AS calendar ON true
    GROUP BY ALL
)
SELECT
    commune_code,
    year,
    earlier[2] + if(
        earlier[1] = year,
        0,
        (later[2] - earlier[2]) * (year - earlier[1]) / (later[1] - earlier[1])
    ) AS conso,
    earlier[1] <> year AS filled
FROM around
WHERE earlier IS NOT NULL AND later IS NOT NULL
