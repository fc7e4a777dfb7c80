-- Chains are followed backwards from their ends, so codes on or before a loop are never reached.
WITH RECURSIVE links AS (
    SELECT old_code, new_code
    FROM commune_mergers
    WHERE new_code <> old_code
    QUALIFY row_number() OVER (
        PARTITION BY old_code ORDER BY effective_year DESC NULLS LAST, new_code
    ) = 1
),
resolved AS (
    SELECT old_code, new_code AS current_code, 1 AS hops
    FROM links
    WHERE new_code NOT IN (SELECT old_code FROM links)
    UNION ALL
    SELECT links.old_code, current_code, hops + 1
    FROM links
    JOIN resolved ON resolved.old_code = links.new_code
)
SELECT old_code, current_code, hops, current_code IS NULL AS looped
FROM links
LEFT JOIN resolved USING (old_code)
