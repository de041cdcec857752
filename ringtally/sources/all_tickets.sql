SELECT * FROM call_tickets
