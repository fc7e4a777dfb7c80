SELECT CAST(row_number() OVER (ORDER BY department) AS INTEGER) AS position, *
FROM sector_counts_report
