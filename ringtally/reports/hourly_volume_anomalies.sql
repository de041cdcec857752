WITH counted AS (
    SELECT client_id, call_date, call_hour, count(*) AS calls
    FROM ({{operators/calls}})
    WHERE direction = 'IN' AND call_date BETWEEN DATE '2024-02-05' AND DATE '2024-03-17'
    GROUP BY ALL
), hours AS (
    SELECT client_id, call_date, call_hour, sum(calls)::BIGINT AS calls
    FROM (
        FROM counted
        UNION ALL
        SELECT client_id, DATE '2024-02-05' + (step // 24)::INT, (step % 24)::INT, 0
        FROM (SELECT client_id, unnest(range(42 * 24)) AS step FROM (SELECT DISTINCT client_id FROM counted))
    )
    GROUP BY ALL
), centred AS (
    SELECT *, median(calls) OVER (PARTITION BY client_id, call_hour, isodow(call_date) > 5) AS typical_calls FROM hours
), spread_out AS (
    SELECT *, median(abs(calls - typical_calls)) OVER (PARTITION BY client_id, call_hour, isodow(call_date) > 5) AS spread
    FROM centred
)
SELECT *, (calls - typical_calls) / greatest(spread, 2) AS score FROM spread_out WHERE abs(score) >= 6
