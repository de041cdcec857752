-- The calls whose ticket arrived at most two hours after their start.
FROM ({{operators/calls}}) WHERE create_date BETWEEN start_time AND start_time + INTERVAL 2 HOUR
