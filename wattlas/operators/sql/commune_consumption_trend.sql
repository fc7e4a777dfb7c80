SELECT
    a.commune_code,
    CAST(count(*) AS INTEGER) AS n_years,
    min(a.year) AS first_year,
    max(a.year) AS last_year,
    if(count(*) > 1, regr_slope(a.conso, a.year), NULL) AS slope,
    first(a.conso / nullif(b.conso, 0) ORDER BY a.year DESC) AS last_ratio
FROM yearly_consumption AS a
LEFT JOIN yearly_consumption AS b ON b.commune_code = a.commune_code AND b.year = a.year - 1
GROUP BY a.commune_code
