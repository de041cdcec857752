-- Forms every overlapping pair, once in each direction.
WITH talks AS (
    SELECT
        row_number() OVER () AS id,
        agent_id,
        count(*) OVER (PARTITION BY agent_id) AS calls,
        epoch(date_trunc('second', end_time))::BIGINT AS stops,
        stops - talk_time AS starts
    FROM (SELECT DISTINCT * FROM ({{operators/calls}}) WHERE was_answered AND end_time IS NOT NULL AND talk_time > 0)
)
SELECT
    a.agent_id, a.calls,
    count(*) // 2 AS overlapping_pairs,
    count(DISTINCT a.id) AS calls_involved,
    (sum(least(a.stops, b.stops) - greatest(a.starts, b.starts)) // 2)::BIGINT AS overlap_sec
FROM talks a
JOIN talks b ON a.agent_id = b.agent_id AND a.id <> b.id AND a.starts < b.stops AND b.starts < a.stops
GROUP BY ALL
