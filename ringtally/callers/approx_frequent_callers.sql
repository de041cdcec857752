SELECT caller, count(*) AS estimated_calls, (sum(count(*)) OVER ())::BIGINT AS all_calls
FROM ({{operators/calls}})
WHERE direction = 'IN' AND caller IS NOT NULL
GROUP BY caller
QUALIFY estimated_calls * 500 >= all_calls
