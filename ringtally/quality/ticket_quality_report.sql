WITH counted AS (
    SELECT
        client_id,
        count(*) AS tickets,
        count(*) - count(DISTINCT t) AS repeated_row,
        count(*) FILTER (start_time IS NULL) AS no_start,
        count(*) FILTER (status IS NULL) AS no_status,
        count(*) FILTER (end_time < start_time) AS ends_before_start,
        count(*) FILTER (start_time > create_date) AS starts_after_arrival,
        count(*) FILTER (talk_time < 0 OR queue_time < 0 OR ring_time < 0 OR post_call_time < 0) AS negative_seconds,
        count(*) FILTER (answer_time <> '0000-00-00 00:00:00' AND (
            answer_time LIKE '0000%'
            OR strftime(try_cast(answer_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM answer_time
        )) AS bad_answer_time,
        count(*) FILTER (length(agent_name) > 255 OR length(campaign_name) > 255) AS long_label
    FROM call_tickets t
    GROUP BY client_id
)
SELECT client_id, rule_name, tickets, failures, failures / tickets AS failure_rate
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (client_id, tickets)) INTO NAME rule_name VALUE failures)
