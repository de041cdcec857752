-- The fresh rows of a refresh at the start of 2030: none, unless tickets are dated that far ahead.
WITH loaded AS (FROM ({{operators/tickets_per_account}}) WHERE start_time >= TIMESTAMP '2029-12-31 22:00:00')
FROM ({{operators/coarse_summary}})
