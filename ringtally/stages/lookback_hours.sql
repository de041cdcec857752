SELECT * FROM call_tickets WHERE start_time >= TIMESTAMP '2024-03-18 14:20:00'
