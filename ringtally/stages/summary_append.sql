FROM stored_summary UNION ALL BY NAME FROM ({{plans/incremental_rows}})
