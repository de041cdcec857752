SELECT s.*, EXISTS (
    FROM call_tickets t
    WHERE t.create_date >= TIMESTAMP '2024-03-18 00:00:00'
        AND t.start_time::DATE IS NOT DISTINCT FROM s.call_date
        AND hour(t.start_time) IS NOT DISTINCT FROM s.call_hour
) AS restated
FROM ({{plans/summary_full_load}}) s
