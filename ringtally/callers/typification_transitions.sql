WITH coded AS (
    SELECT DISTINCT client_id, caller, start_time, outcome_code
    FROM ({{operators/calls}})
    WHERE caller IS NOT NULL AND outcome_code IS NOT NULL
), steps AS (
    SELECT client_id, outcome_code AS from_code, lead(outcome_code) OVER history AS to_code
    FROM coded
    WINDOW history AS (PARTITION BY client_id, caller ORDER BY start_time, outcome_code)
    QUALIFY lead(start_time) OVER history <= start_time + INTERVAL 168 HOUR
)
SELECT *, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY client_id, from_code) AS probability
FROM steps
GROUP BY client_id, from_code, to_code
