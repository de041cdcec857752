WITH call_tickets AS (
    FROM main.call_tickets UNION ALL BY NAME FROM agency_tickets
), talks AS (
    SELECT agent_id, date_trunc('second', end_time) AS ended, talk_time, greatest(post_call_time, 0) AS wrap_up
    FROM ({{operators/calls}}) WHERE was_answered AND end_time IS NOT NULL AND talk_time > 0
), uses(agent_id, kind, since, until) AS (
    SELECT agent_id, 'paid', shift_start, shift_end FROM ({{workforce/shift_spans}})
    UNION SELECT agent_id, 'talk', ended - to_seconds(talk_time), ended FROM talks
    UNION SELECT agent_id, 'wrap', ended, ended + to_seconds(wrap_up) FROM talks WHERE wrap_up > 0
), daily AS (
    SELECT agent_id, kind, midnight, greatest(since, midnight) AS since, least(until, midnight + INTERVAL 1 DAY) AS until
    FROM (SELECT *, unnest(range(date_trunc('day', since)::TIMESTAMP, until, INTERVAL 1 DAY)) AS midnight FROM uses)
), cuts AS (
    SELECT *, date_diff('second', cut, lead(cut) OVER (PARTITION BY agent_id, midnight ORDER BY cut)) AS length
    FROM (SELECT DISTINCT agent_id, midnight, unnest([since, until]) AS cut FROM daily)
), stretches AS (
    SELECT agent_id, midnight, cut, length,
        bool_or(kind = 'paid') AS paid, bool_or(kind = 'talk') AS talk, bool_or(kind = 'wrap') AS wrap
    FROM cuts JOIN daily USING (agent_id, midnight)
    WHERE since <= cut AND cut < until
    GROUP BY ALL
)
SELECT
    agent_id,
    midnight::DATE AS work_date,
    sum(length * paid::INT)::BIGINT AS paid_sec,
    sum(length * (paid AND talk)::INT)::BIGINT AS talk_sec,
    sum(length * (paid AND wrap AND NOT talk)::INT)::BIGINT AS wrap_sec,
    paid_sec - talk_sec - wrap_sec AS idle_sec,
    sum(length * (NOT paid)::INT)::BIGINT AS unpaid_work_sec,
    (talk_sec + wrap_sec) / nullif(paid_sec, 0) AS utilisation
FROM stretches
GROUP BY agent_id, midnight
