WITH RECURSIVE inbound AS (
    FROM ({{operators/calls}}) WHERE direction = 'IN' AND call_date BETWEEN DATE '2024-02-05' AND DATE '2024-03-17'
), service AS (
    SELECT client_id, avg(talk_time::BIGINT + post_call_time) AS service_sec
    FROM inbound
    WHERE was_answered AND talk_time >= 0 AND post_call_time >= 0
    GROUP BY ALL
), demand AS (
    SELECT i.client_id, isodow(start_time)::INT AS weekday, call_hour, count(*) / 6 AS calls_per_hour, service_sec
    FROM inbound i JOIN service s ON i.client_id IS NOT DISTINCT FROM s.client_id
    WHERE service_sec > 0
    GROUP BY ALL
), erlang AS (
    SELECT *, calls_per_hour * service_sec / 3600 AS a, 0 AS n, 1::DOUBLE AS b FROM demand
    UNION ALL
    SELECT * REPLACE (n + 1 AS n, a * b / (n + 1 + a * b) AS b) FROM erlang WHERE n < 2 * a + 5
)
SELECT client_id, weekday, call_hour, calls_per_hour, service_sec, min(n) AS agents, arg_min(level, n) AS service_level
FROM (SELECT *, 1 - n * b / (n - a * (1 - b)) * exp(-20 * (n - a) / service_sec) AS level FROM erlang WHERE n > a)
WHERE level >= 0.8
GROUP BY ALL
