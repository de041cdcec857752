FROM stored_summary WHERE false UNION ALL BY NAME FROM ({{plans/summary_full_load}})
