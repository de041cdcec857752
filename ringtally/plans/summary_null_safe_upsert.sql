WITH loaded AS (FROM ({{operators/tickets_per_account}}) WHERE start_time::DATE = DATE '2024-03-18'),
fresh AS ({{operators/fine_summary}})
FROM stored_summary s WHERE NOT EXISTS (FROM fresh f WHERE {{plans/same_summary_key_null_safe}})
UNION ALL BY NAME
FROM fresh
