WITH loaded AS (SELECT t.* FROM ({{ingest/ticket_change_merge}}) t LEFT JOIN client_accounts USING (client_id))
FROM ({{operators/fine_summary}})
