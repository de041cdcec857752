WITH migrated AS (
    SELECT
        client_id, direction, marker_type, agent_id,
        coalesce(agent_name, 'N/A') AS agent_name,
        coalesce(campaign_name, 'N/A') AS campaign_name,
        call_date, call_hour, total_calls, total_answered, total_unanswered,
        abandoned_0_5_sec, abandoned_6_10_sec, abandoned_11_15_sec, abandoned_16_20_sec,
        coalesce(abandoned_21_30_sec, abandoned_21_25_sec + abandoned_26_30_sec) AS abandoned_21_30_sec,
        coalesce(abandoned_31_60_sec, abandoned_31_40_sec + abandoned_41_50_sec + abandoned_51_60_sec) AS abandoned_31_60_sec,
        abandoned_61_120_sec,
        coalesce(
            abandoned_over_120_sec,
            abandoned_121_180_sec + abandoned_181_240_sec + abandoned_241_300_sec + abandoned_over_300_sec
        ) AS abandoned_over_120_sec,
        avg_handle_time_sec, avg_after_call_work_sec,
        count(*) AS copies
    FROM stored_summary
    GROUP BY ALL
)
SELECT *, CASE
    WHEN coalesce(total_answered + total_unanswered <> total_calls, true) THEN 'bad_totals'
    WHEN coalesce(
        abandoned_0_5_sec + abandoned_6_10_sec + abandoned_11_15_sec + abandoned_16_20_sec + abandoned_21_30_sec
        + abandoned_31_60_sec + abandoned_61_120_sec + abandoned_over_120_sec > total_unanswered, true
    ) THEN 'bad_ranges'
    WHEN count(*) OVER (
        PARTITION BY client_id, direction, marker_type, agent_id, agent_name, campaign_name, call_date, call_hour
    ) > 1 THEN 'conflict'
    ELSE 'ok'
END AS verdict
FROM migrated
