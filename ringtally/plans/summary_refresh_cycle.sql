-- A row that some run wrote survives unless a later run wrote a row with a matching key.
WITH runs AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-03-18 15:55:00', TIMESTAMP '2024-03-18 16:20:00', INTERVAL 5 MINUTE)) AS run_time
), measured AS (
    SELECT
        c.*,
        run_time,
        run_time = TIMESTAMP '2024-03-18 15:55:00' AS is_full,
        CASE WHEN NOT was_answered THEN talk_time END AS gave_up_after
    FROM ({{operators/calls}}) c
    LEFT JOIN client_accounts USING (client_id)
    JOIN runs ON create_date IS NULL OR create_date <= run_time
    WHERE is_full OR start_time >= run_time - INTERVAL 2 HOUR
), written AS (
    SELECT
        run_time, is_full, client_id, direction, marker_type, agent_id,
        agent_label AS agent_name, campaign_label AS campaign_name, call_date, call_hour,
        {{operators/summary_measures}}
    FROM measured
    GROUP BY ALL
)
SELECT * EXCLUDE (run_time, is_full, handle_time_sum, handle_time_count, acw_sum, acw_count) REPLACE (
    if(is_full, abandoned_21_25_sec, NULL) AS abandoned_21_25_sec,
    if(is_full, abandoned_26_30_sec, NULL) AS abandoned_26_30_sec,
    if(is_full, abandoned_31_40_sec, NULL) AS abandoned_31_40_sec,
    if(is_full, abandoned_41_50_sec, NULL) AS abandoned_41_50_sec,
    if(is_full, abandoned_51_60_sec, NULL) AS abandoned_51_60_sec,
    if(is_full, abandoned_121_180_sec, NULL) AS abandoned_121_180_sec,
    if(is_full, abandoned_181_240_sec, NULL) AS abandoned_181_240_sec,
    if(is_full, abandoned_241_300_sec, NULL) AS abandoned_241_300_sec,
    if(is_full, abandoned_over_300_sec, NULL) AS abandoned_over_300_sec,
    if(is_full, NULL, abandoned_21_30_sec) AS abandoned_21_30_sec,
    if(is_full, NULL, abandoned_31_60_sec) AS abandoned_31_60_sec,
    if(is_full, NULL, abandoned_over_120_sec) AS abandoned_over_120_sec
)
FROM written s
WHERE NOT EXISTS (FROM written f WHERE f.run_time > s.run_time AND {{plans/same_summary_key}})
