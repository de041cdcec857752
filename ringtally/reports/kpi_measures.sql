-- The aggregates that the KPI reports share.
count(*) AS total_calls,
count(*) FILTER (was_answered) AS total_answered,
avg(was_answered::INT) AS answer_rate,
avg(handle_sec) AS avg_handle_time_sec,
avg(acw_sec) AS avg_after_call_work_sec
