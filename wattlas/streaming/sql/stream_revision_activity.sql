SELECT
    timezone('UTC', CAST(date_trunc('week', timezone('UTC', published_at)) AS TIMESTAMP))
        AS week_start,
    department,
    count(*) AS revisions,
    count(*) FILTER (withdrawn) AS withdrawals,
    count(*) FILTER (received_at > published_at + INTERVAL 24 HOURS) AS late_revisions,
    count(DISTINCT commune_code) AS communes,
    max(received_at) AS last_received_at
FROM (SELECT DISTINCT ON (revision_id) * FROM commune_revisions)
GROUP BY ALL
