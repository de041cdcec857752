-- The hourly summary of `loaded` with the 8 coarse abandonment ranges.
SELECT
    client_id, direction, marker_type, agent_id, agent_name, campaign_name, call_date, call_hour,
    total_calls, total_answered, total_unanswered,
    abandoned_0_5_sec, abandoned_6_10_sec, abandoned_11_15_sec, abandoned_16_20_sec,
    abandoned_21_30_sec, abandoned_31_60_sec, abandoned_61_120_sec, abandoned_over_120_sec,
    avg_handle_time_sec, avg_after_call_work_sec
FROM ({{operators/additive_summary}})
