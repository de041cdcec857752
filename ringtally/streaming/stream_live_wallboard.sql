SELECT
    client_id,
    count(*) FILTER (status = 'QUEUED') AS queued,
    count(*) FILTER (status = 'DIALING') AS dialing,
    count(*) FILTER (status = 'RECORDING') AS in_progress,
    min(start_time) AS oldest_start,
    count(*) FILTER (changed_at < TIMESTAMP '2024-03-18 14:20:00') AS stuck
FROM ({{ingest/ticket_change_merge}})
WHERE status IN ('QUEUED', 'DIALING', 'RECORDING')
GROUP BY ALL
