WITH loaded AS (
    FROM ({{operators/tickets_per_account}}) WHERE start_time::DATE BETWEEN DATE '2024-02-04' AND DATE '2024-03-06'
)
FROM stored_summary WHERE (call_date BETWEEN DATE '2024-02-04' AND DATE '2024-03-06') IS NOT TRUE
UNION ALL BY NAME
FROM ({{operators/complete_summary}})
