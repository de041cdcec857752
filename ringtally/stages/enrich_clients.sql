SELECT t.*, c.name AS client_name FROM call_tickets t LEFT JOIN client_accounts c USING (client_id)
