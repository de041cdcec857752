WITH known AS (SELECT row_number() OVER () AS id, * FROM ({{operators/calls}}) WHERE caller IS NOT NULL)
SELECT
    a.client_id, a.caller, a.start_time,
    r.start_time AS recovered_at,
    CASE WHEN r.id IS NULL THEN 'lost' WHEN r.direction = 'OUT' THEN 'called_back' ELSE 'called_again' END AS outcome
FROM known a
LEFT JOIN (FROM known WHERE was_answered) r ON r.client_id IS NOT DISTINCT FROM a.client_id AND r.caller = a.caller
    AND r.start_time > a.start_time AND r.start_time <= a.start_time + INTERVAL 24 HOUR
WHERE NOT a.was_answered AND a.direction = 'IN'
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY r.start_time, r.direction IS DISTINCT FROM 'OUT') = 1
