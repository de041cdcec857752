WITH known AS (FROM ({{streaming/on_time_calls}}) WHERE caller IS NOT NULL)
SELECT DISTINCT client_id, caller, start_time, start_time + INTERVAL 60 MINUTE AS due_at
FROM known a
WHERE NOT was_answered AND direction = 'IN' AND NOT EXISTS (
    FROM known r
    WHERE r.was_answered AND r.client_id IS NOT DISTINCT FROM a.client_id AND r.caller = a.caller
        AND r.start_time > a.start_time AND r.start_time <= a.start_time + INTERVAL 60 MINUTE
)
