SELECT commune_code, year, avg(res_avg_mwh) AS conso
FROM filter_served_rows
GROUP BY ALL
