WITH fresh AS ({{plans/incremental_rows}})
FROM stored_summary s WHERE NOT EXISTS (FROM fresh f WHERE {{plans/same_summary_key}})
UNION ALL BY NAME
FROM fresh
