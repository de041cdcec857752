-- The fresh rows of the refresh at 16:20 with two hours of look-back.
WITH loaded AS (FROM ({{operators/tickets_per_account}}) WHERE start_time >= TIMESTAMP '2024-03-18 14:20:00')
FROM ({{operators/coarse_summary}})
