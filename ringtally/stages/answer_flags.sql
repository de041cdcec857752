SELECT
    coalesce(agent_id <> '\N' AND answer_time <> '0000-00-00 00:00:00', false)::INT AS total_answered_calls,
    1 - total_answered_calls AS total_unanswered_calls,
    *
FROM call_tickets
