WITH lines AS (
    SELECT DISTINCT file_name, line_no, string_split(raw_line, chr(9)) AS fields FROM ticket_export WHERE line_no <> 1
), marked AS (
    SELECT *, CASE
        WHEN len(fields) IS DISTINCT FROM 22 THEN 'field_count'
        WHEN NOT list_bool_and([
            f IN ('\N', '') OR (regexp_full_match(f, '-?[0-9]+') AND try_cast(f AS BIGINT) IS NOT NULL)
            FOR f IN list_select(fields, [1, 10])
        ] || [
            f IN ('\N', '') OR (regexp_full_match(f, '-?[0-9]+') AND try_cast(f AS INT) IS NOT NULL)
            FOR f IN list_select(fields, [15, 16, 17, 18, 20])
        ]) THEN 'bad_integer'
        WHEN NOT list_bool_and([
            f IN ('\N', '', '0000-00-00 00:00:00') OR (
                regexp_full_match(f, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
                AND f[1:4] <> '0000' AND f[12:13] < '24' AND f[18:19] < '60'
                AND try_cast(f AS TIMESTAMP) IS NOT NULL
            )
            FOR f IN list_select(fields, [2, 3, 5, 6])
        ]) THEN 'bad_timestamp'
    END AS reject_reason
    FROM lines
)
SELECT
    file_name, line_no, reject_reason,
    try_cast(ticket[1] AS BIGINT) AS client_id,
    try_cast(ticket[2] AS TIMESTAMP) AS create_date,
    try_cast(ticket[3] AS TIMESTAMP) AS start_time,
    nullif(ticket[4], '\N') AS answer_time,
    try_cast(ticket[5] AS TIMESTAMP) AS end_time,
    try_cast(ticket[6] AS TIMESTAMP) AS queue_date,
    nullif(ticket[7], '\N') AS queue_answer,
    nullif(ticket[8], '\N') AS source_number,
    nullif(ticket[9], '\N') AS status,
    try_cast(ticket[10] AS BIGINT) AS campaign_id,
    nullif(ticket[11], '\N') AS campaign_name,
    nullif(ticket[12], '\N') AS direction,
    ticket[13] AS agent_id,
    nullif(ticket[14], '\N') AS agent_name,
    try_cast(ticket[15] AS INT) AS talk_time,
    try_cast(ticket[16] AS INT) AS queue_time,
    try_cast(ticket[17] AS INT) AS ring_time,
    try_cast(ticket[18] AS INT) AS is_answered,
    nullif(ticket[19], '\N') AS marker_type,
    try_cast(ticket[20] AS INT) AS post_call_time,
    nullif(ticket[21], '\N') AS typification_code,
    nullif(ticket[22], '\N') AS typification_desc
FROM (SELECT *, CASE WHEN reject_reason IS NULL THEN fields END AS ticket FROM marked)
