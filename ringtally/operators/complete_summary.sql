-- The hourly summary of `loaded` with all 17 abandonment ranges.
SELECT * EXCLUDE (handle_time_sum, handle_time_count, acw_sum, acw_count)
FROM ({{operators/additive_summary}})
