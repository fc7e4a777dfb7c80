SELECT year, count(*) AS n
FROM raw_rows
WHERE year IS NOT NULL
GROUP BY year
