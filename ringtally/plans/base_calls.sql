SELECT
    coalesce(t.agent_id <> '\N' AND t.answer_time <> '0000-00-00 00:00:00', false)::INT AS total_answered_calls,
    1 - total_answered_calls AS total_unanswered_calls,
    c.name AS client_name,
    t.*
FROM call_tickets t LEFT JOIN client_accounts c USING (client_id)
