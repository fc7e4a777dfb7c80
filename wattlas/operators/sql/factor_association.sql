WITH cells AS (
    SELECT
        *,
        sum(n) OVER (PARTITION BY factor, conso_ord) * sum(n) OVER (PARTITION BY factor, class_ord)
            / sum(n) OVER (PARTITION BY factor) AS expected
    FROM band_factor_counts
),
tables AS (
    SELECT
        factor,
        CAST(sum(n) AS BIGINT) AS communes,
        sum(pow(n - expected, 2) / expected) AS chi_square,
        count(DISTINCT conso_ord) AS r,
        count(DISTINCT class_ord) AS c
    FROM cells
    WHERE expected > 0
    GROUP BY factor
)
SELECT
    factor,
    communes,
    chi_square,
    CAST((r - 1) * (c - 1) AS INTEGER) AS dof,
    sqrt(chi_square / nullif(communes * (least(r, c) - 1), 0)) AS cramers_v
FROM tables
