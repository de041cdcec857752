-- Every ticket once per account of its client, and once if there is none.
SELECT call_tickets.* FROM call_tickets LEFT JOIN client_accounts USING (client_id)
