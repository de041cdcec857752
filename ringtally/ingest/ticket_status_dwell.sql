WITH steps AS (
    SELECT DISTINCT
        ticket_id, change_id,
        date_trunc('second', changed_at) AS changed_at,
        CASE WHEN op = 'D' THEN '(deleted)' ELSE coalesce(status, '(none)') END AS state
    FROM ticket_changes
), entries AS (
    FROM steps QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY ticket_id ORDER BY change_id)
), stays AS (
    SELECT
        state,
        lead(state) OVER history AS next_state,
        date_diff('second', changed_at, lead(changed_at, 1, TIMESTAMP '2024-03-18 16:20:00') OVER history) AS seconds
    FROM entries
    WINDOW history AS (PARTITION BY ticket_id ORDER BY change_id)
)
SELECT state, next_state, count(*) AS stays, avg(seconds) AS avg_sec, max(seconds) AS max_sec, count(*) FILTER (seconds > 7200) AS over_two_hours
FROM stays
GROUP BY ALL
