WITH tickets AS ({{operators/tickets_per_account}}),
fresh AS ({{plans/incremental_rows}}),
idle AS ({{plans/idle_rows}}),
runs(run_name, rows_read, summary_rows, rows_deleted) AS (
    SELECT
        'full',
        (SELECT count(*) FROM tickets),
        (SELECT count(*) FROM ({{plans/summary_full_load}})),
        (SELECT count(*) FROM stored_summary)
    UNION ALL
    SELECT
        'incremental',
        (SELECT count(*) FROM tickets WHERE start_time >= TIMESTAMP '2024-03-18 14:20:00'),
        (SELECT count(*) FROM fresh),
        (SELECT count(*) FROM stored_summary s WHERE EXISTS (FROM fresh f WHERE {{plans/same_summary_key}}))
    UNION ALL
    SELECT
        'idle',
        (SELECT count(*) FROM tickets WHERE start_time >= TIMESTAMP '2029-12-31 22:00:00'),
        (SELECT count(*) FROM idle),
        (SELECT count(*) FROM stored_summary s WHERE EXISTS (FROM idle f WHERE {{plans/same_summary_key}}))
)
SELECT
    *,
    summary_rows AS rows_inserted,
    (SELECT count(*) FROM stored_summary) - rows_deleted + summary_rows AS rows_after,
    run_name <> 'full' AND rows_read = 0 AS skipped
FROM runs
