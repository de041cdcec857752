WITH loaded AS ({{operators/tickets_per_account}})
FROM ({{operators/fine_summary}})
