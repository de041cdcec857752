WITH marked AS (
    SELECT *, start_time < first_seen - to_hours(hours_back) AS missed
    FROM (
        SELECT
            client_id, start_time,
            time_bucket(INTERVAL 5 MINUTE, create_date - INTERVAL 1 MICROSECOND) + INTERVAL 5 MINUTE AS first_seen,
            unnest([1, 2, 4, 8, 24, 72]) AS hours_back
        FROM ({{operators/calls}})
        WHERE start_time IS NOT NULL AND create_date IS NOT NULL
    )
)
SELECT
    client_id, hours_back,
    count(*) AS calls,
    count(*) FILTER (missed) AS missed_calls,
    missed_calls / calls AS missed_share,
    count(DISTINCT date_trunc('hour', start_time)) FILTER (missed) AS hours_affected
FROM marked
GROUP BY client_id, hours_back
