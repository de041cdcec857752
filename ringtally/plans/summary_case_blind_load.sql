WITH folded AS (
    SELECT * REPLACE (
        lower(rtrim(status, ' ')) AS status,
        lower(rtrim(direction, ' ')) AS direction,
        lower(rtrim(marker_type, ' ')) AS marker_type,
        lower(rtrim(agent_id, ' ')) AS agent_id,
        lower(rtrim(answer_time, ' ')) AS answer_time,
        lower(rtrim(coalesce(left(agent_name, 255), 'N/A'), ' ')) AS agent_name,
        lower(rtrim(coalesce(left(campaign_name, 255), 'N/A'), ' ')) AS campaign_name
    )
    FROM ({{operators/tickets_per_account}})
), measured AS (
    SELECT
        *,
        coalesce(agent_id <> '\n' AND answer_time <> '0000-00-00 00:00:00', false) AS was_answered,
        CASE WHEN NOT was_answered THEN talk_time END AS gave_up_after,
        date_diff('second', date_trunc('second', start_time), date_trunc('second', end_time)) AS handle_sec,
        CASE WHEN is_answered = 1 THEN post_call_time END AS acw_sec
    FROM folded
    WHERE status <> 'recording'
), summarised AS (
    SELECT
        client_id, direction, marker_type, agent_id, agent_name, campaign_name,
        start_time::DATE AS call_date,
        hour(start_time)::INT AS call_hour,
        {{operators/summary_measures}}
    FROM measured
    GROUP BY ALL
)
SELECT * EXCLUDE (
    abandoned_21_30_sec, abandoned_31_60_sec, abandoned_over_120_sec,
    handle_time_sum, handle_time_count, acw_sum, acw_count
)
FROM summarised
