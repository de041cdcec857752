SELECT * FROM call_tickets WHERE status <> 'RECORDING'
