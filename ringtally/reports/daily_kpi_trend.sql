WITH counted AS (FROM ({{operators/calls}}) WHERE call_date BETWEEN DATE '2024-02-05' AND DATE '2024-03-18'),
days AS (
    SELECT client_id, DATE '2024-02-05' + unnest(range(43))::INT AS call_date FROM (SELECT DISTINCT client_id FROM counted)
)
SELECT
    d.client_id,
    d.call_date,
    count(*) FILTER (c.call_date = d.call_date) AS calls,
    count(*) FILTER (c.call_date = d.call_date AND was_answered) AS answered,
    count(*) FILTER (c.call_date > d.call_date - 7) AS calls_7d,
    avg(was_answered::INT) FILTER (c.call_date > d.call_date - 7) AS answer_rate_7d,
    (calls - count(*) FILTER (c.call_date = d.call_date - 7))
        / nullif(count(*) FILTER (c.call_date = d.call_date - 7), 0) AS week_change
FROM days d
LEFT JOIN counted c ON c.client_id IS NOT DISTINCT FROM d.client_id AND c.call_date BETWEEN d.call_date - 7 AND d.call_date
GROUP BY d.client_id, d.call_date
