SELECT
    * REPLACE (try_cast(handle_sec AS DECIMAL(10, 2)) AS handle_sec),
    try_cast(if(is_answered = 1, post_call_time, NULL) AS DECIMAL(10, 2)) AS acw_sec
FROM ({{stages/handle_seconds}})
