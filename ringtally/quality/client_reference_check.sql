SELECT
    client_id,
    count(*) FILTER (is_account) AS account_rows,
    count(*) FILTER (NOT is_account) AS ticket_rows,
    count(DISTINCT name) AS distinct_names,
    CASE WHEN client_id IS NOT NULL AND account_rows > 1 THEN ticket_rows * (account_rows - 1) ELSE 0 END AS extra_rows,
    CASE
        WHEN client_id IS NULL THEN 'no_id'
        WHEN account_rows = 0 THEN 'unknown'
        WHEN account_rows > 1 THEN 'repeated'
        WHEN ticket_rows = 0 THEN 'unused'
        ELSE 'ok'
    END AS finding
FROM (SELECT client_id, name, true AS is_account FROM client_accounts UNION ALL SELECT client_id, NULL, false FROM call_tickets)
GROUP BY client_id
