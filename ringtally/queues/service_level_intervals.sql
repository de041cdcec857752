SELECT
    client_id, campaign_id,
    time_bucket(INTERVAL 30 MINUTE, start_time) AS interval_start,
    count(*) AS offered,
    count(*) FILTER (was_answered) AS answered,
    count(*) FILTER (was_answered AND queue_time BETWEEN 0 AND 20) AS answered_in_20,
    count(*) FILTER (NOT was_answered AND talk_time <= 5) AS short_abandons,
    answered_in_20 / nullif(offered - short_abandons, 0) AS service_level,
    avg(queue_time) FILTER (was_answered AND queue_time >= 0) AS avg_speed_of_answer_sec
FROM ({{operators/calls}})
WHERE direction = 'IN' AND start_time IS NOT NULL
GROUP BY 1, 2, 3
