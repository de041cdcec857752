SELECT * REPLACE (
    CASE WHEN NOT erased THEN source_number END AS source_number,
    CASE WHEN NOT erased THEN typification_desc END AS typification_desc
)
FROM (
    SELECT *, coalesce(coalesce(start_time, create_date) < TIMESTAMP '2024-03-18 16:20:00' - INTERVAL 30 DAY, true) AS erased
    FROM call_tickets
)
