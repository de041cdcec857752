SELECT
    file_name,
    count(line_no) AS data_lines,
    count(line_no) - count(reject_reason) AS accepted,
    count(reject_reason) AS rejected,
    min(start_time) AS first_start,
    max(start_time) AS last_start,
    coalesce(sum(talk_time), 0)::BIGINT AS talk_sec
FROM (SELECT DISTINCT file_name FROM ticket_export)
LEFT JOIN ({{ingest/ticket_export_ingest}}) USING (file_name)
GROUP BY ALL
