-- The additive hourly summary of the tickets in `loaded`, which the including statement defines.
WITH measured AS (
    SELECT
        * REPLACE (
            coalesce(left(agent_name, 255), 'N/A') AS agent_name,
            coalesce(left(campaign_name, 255), 'N/A') AS campaign_name
        ),
        coalesce(agent_id <> '\N' AND answer_time <> '0000-00-00 00:00:00', false) AS was_answered,
        CASE WHEN NOT was_answered THEN talk_time END AS gave_up_after,
        date_diff('second', date_trunc('second', start_time), date_trunc('second', end_time)) AS handle_sec,
        CASE WHEN is_answered = 1 THEN post_call_time END AS acw_sec
    FROM loaded
    WHERE status <> 'RECORDING'
)
SELECT
    client_id, direction, marker_type, agent_id, agent_name, campaign_name,
    start_time::DATE AS call_date,
    hour(start_time)::INT AS call_hour,
    {{operators/summary_measures}}
FROM measured
GROUP BY ALL
