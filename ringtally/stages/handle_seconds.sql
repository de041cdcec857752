SELECT *, date_diff('second', date_trunc('second', start_time), date_trunc('second', end_time)) AS handle_sec
FROM call_tickets
