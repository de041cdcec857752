WITH loaded AS (
    FROM ({{operators/tickets_per_account}}) WHERE create_date BETWEEN start_time AND start_time + INTERVAL 2 HOUR
)
FROM ({{operators/coarse_summary}})
