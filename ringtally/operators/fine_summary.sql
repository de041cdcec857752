-- The hourly summary of `loaded` with the 14 fine abandonment ranges.
SELECT * EXCLUDE (abandoned_21_30_sec, abandoned_31_60_sec, abandoned_over_120_sec)
FROM ({{operators/complete_summary}})
