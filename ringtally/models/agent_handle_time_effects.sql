WITH RECURSIVE counted AS (
    SELECT agent_id, campaign_id, handle_sec, ln(handle_sec) AS y
    FROM ({{operators/calls}})
    WHERE was_answered AND campaign_id IS NOT NULL AND handle_sec >= 1
), fitted(step, agent_id, effect) AS (
    SELECT DISTINCT 0, agent_id, 0::DOUBLE FROM counted
    UNION ALL
    SELECT step + 1, agent_id, sum(y - campaign_effect) / (count(*) + 10)
    FROM (SELECT *, avg(y - effect) OVER (PARTITION BY campaign_id) AS campaign_effect FROM counted JOIN fitted USING (agent_id))
    WHERE step < 10
    GROUP BY step, agent_id
)
SELECT agent_id, count(*) AS calls, avg(handle_sec) AS avg_handle_time_sec, exp(max(effect)) AS pace_factor
FROM counted JOIN fitted USING (agent_id)
WHERE step = 10
GROUP BY agent_id
