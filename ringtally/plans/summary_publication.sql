WITH rebuilt AS ({{plans/summary_full_load}}), fresh AS ({{plans/incremental_rows}}), published AS (
    SELECT *, 'stored' AS publication FROM stored_summary
    UNION ALL BY NAME
    SELECT *, 'full' AS publication FROM rebuilt
    UNION ALL BY NAME
    SELECT *, 'incremental' AS publication FROM fresh
    UNION ALL BY NAME
    SELECT *, 'incremental' AS publication
    FROM rebuilt s WHERE NOT EXISTS (FROM fresh f WHERE {{plans/same_summary_key}})
)
SELECT
    publication, client_id, call_date, call_hour,
    count(*) AS summary_rows,
    coalesce(sum(total_calls), 0)::BIGINT AS total_calls,
    coalesce(sum(total_answered), 0)::BIGINT AS total_answered,
    coalesce(sum(total_unanswered), 0)::BIGINT AS total_unanswered,
    coalesce(sum(list_sum([*COLUMNS('^abandoned_')])), 0)::BIGINT AS abandoned
FROM published
GROUP BY publication, client_id, call_date, call_hour
