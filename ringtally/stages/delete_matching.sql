FROM stored_summary s WHERE NOT EXISTS (FROM ({{plans/incremental_rows}}) f WHERE {{plans/same_summary_key}})
