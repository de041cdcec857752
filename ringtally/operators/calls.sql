-- Finished calls with the derived columns that the reports share.
SELECT
    *,
    coalesce(agent_id <> '\N' AND answer_time <> '0000-00-00 00:00:00', false) AS was_answered,
    date_diff('second', date_trunc('second', start_time), date_trunc('second', end_time)) AS handle_sec,
    CASE WHEN is_answered = 1 THEN post_call_time END AS acw_sec,
    coalesce(left(agent_name, 255), 'N/A') AS agent_label,
    coalesce(left(campaign_name, 255), 'N/A') AS campaign_label,
    start_time::DATE AS call_date,
    hour(start_time)::INT AS call_hour,
    CASE WHEN start_time IS NOT NULL THEN nullif(regexp_replace(source_number, '[^0-9]', '', 'g'), '') END AS caller,
    nullif(upper(trim(typification_code, ' ')), '') AS outcome_code
FROM call_tickets
WHERE status <> 'RECORDING'
