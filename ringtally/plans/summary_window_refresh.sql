WITH loaded AS (FROM ({{operators/tickets_per_account}}) WHERE start_time >= TIMESTAMP '2024-03-18 14:00:00')
FROM stored_summary
WHERE (call_date > DATE '2024-03-18' OR (call_date = DATE '2024-03-18' AND call_hour >= 14)) IS NOT TRUE
    OR NOT EXISTS (FROM loaded)
UNION ALL BY NAME
FROM ({{operators/complete_summary}})
