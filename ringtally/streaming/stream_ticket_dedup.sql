SELECT DISTINCT * FROM call_tickets
