SELECT *, start_time::DATE AS call_date, hour(start_time)::INT AS call_hour FROM call_tickets
