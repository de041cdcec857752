WITH tickets AS (
    SELECT *, 'landed' AS source FROM ({{streaming/stream_ticket_dedup}})
    UNION ALL BY NAME
    SELECT *, 'feed' AS source FROM ({{ingest/ticket_change_merge}})
    UNION ALL BY NAME
    SELECT *, 'export' AS source FROM ({{ingest/ticket_export_ingest}}) WHERE reject_reason IS NULL
), loaded AS (
    SELECT tickets.* FROM tickets LEFT JOIN client_accounts USING (client_id)
), shares AS (
    SELECT
        (
            client_id, direction, marker_type, agent_id, coalesce(left(agent_name, 255), 'N/A'),
            coalesce(left(campaign_name, 255), 'N/A'), start_time::DATE, hour(start_time)::INT
        ) AS summary_key,
        count(*) FILTER (source = 'landed') AS landed_calls,
        count(*) FILTER (source = 'feed') AS feed_calls,
        count(*) FILTER (source = 'export') AS export_calls
    FROM loaded WHERE status <> 'RECORDING'
    GROUP BY ALL
)
SELECT * EXCLUDE (summary_key)
FROM ({{operators/fine_summary}}) JOIN shares ON summary_key IS NOT DISTINCT FROM (
    client_id, direction, marker_type, agent_id, agent_name, campaign_name, call_date, call_hour
)
