WITH loaded AS (FROM call_tickets)
FROM ({{operators/additive_summary}})
