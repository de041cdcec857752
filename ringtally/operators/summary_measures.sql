-- The aggregates of the additive summary, over was_answered, gave_up_after, handle_sec and acw_sec.
count(*) AS total_calls,
count(*) FILTER (was_answered) AS total_answered,
count(*) FILTER (NOT was_answered) AS total_unanswered,
count(*) FILTER (gave_up_after <= 5) AS abandoned_0_5_sec,
count(*) FILTER (gave_up_after BETWEEN 6 AND 10) AS abandoned_6_10_sec,
count(*) FILTER (gave_up_after BETWEEN 11 AND 15) AS abandoned_11_15_sec,
count(*) FILTER (gave_up_after BETWEEN 16 AND 20) AS abandoned_16_20_sec,
count(*) FILTER (gave_up_after BETWEEN 21 AND 25) AS abandoned_21_25_sec,
count(*) FILTER (gave_up_after BETWEEN 26 AND 30) AS abandoned_26_30_sec,
count(*) FILTER (gave_up_after BETWEEN 31 AND 40) AS abandoned_31_40_sec,
count(*) FILTER (gave_up_after BETWEEN 41 AND 50) AS abandoned_41_50_sec,
count(*) FILTER (gave_up_after BETWEEN 51 AND 60) AS abandoned_51_60_sec,
count(*) FILTER (gave_up_after BETWEEN 61 AND 120) AS abandoned_61_120_sec,
count(*) FILTER (gave_up_after BETWEEN 121 AND 180) AS abandoned_121_180_sec,
count(*) FILTER (gave_up_after BETWEEN 181 AND 240) AS abandoned_181_240_sec,
count(*) FILTER (gave_up_after BETWEEN 241 AND 300) AS abandoned_241_300_sec,
count(*) FILTER (gave_up_after >= 301) AS abandoned_over_300_sec,
count(*) FILTER (gave_up_after BETWEEN 21 AND 30) AS abandoned_21_30_sec,
count(*) FILTER (gave_up_after BETWEEN 31 AND 60) AS abandoned_31_60_sec,
count(*) FILTER (gave_up_after >= 121) AS abandoned_over_120_sec,
((sum(handle_sec) * 1000000 // count(handle_sec))::DECIMAL(30, 0) * 0.000001)::DECIMAL(38, 6) AS avg_handle_time_sec,
((sum(acw_sec) * 1000000 // count(acw_sec))::DECIMAL(30, 0) * 0.000001)::DECIMAL(38, 6) AS avg_after_call_work_sec,
coalesce(sum(handle_sec), 0)::BIGINT AS handle_time_sum,
count(handle_sec) AS handle_time_count,
coalesce(sum(acw_sec), 0)::BIGINT AS acw_sum,
count(acw_sec) AS acw_count
