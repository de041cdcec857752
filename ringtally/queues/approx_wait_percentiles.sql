SELECT
    CASE grouping(client_id, campaign_id) WHEN 0 THEN 'campaign' WHEN 1 THEN 'client' ELSE 'centre' END AS level,
    client_id, campaign_id,
    count(*) AS calls,
    list_sort(list(queue_time))[(50 * count(*) + 99) // 100] AS p50_sec,
    list_sort(list(queue_time))[(90 * count(*) + 99) // 100] AS p90_sec,
    list_sort(list(queue_time))[(99 * count(*) + 99) // 100] AS p99_sec
FROM ({{operators/calls}})
WHERE direction = 'IN' AND queue_time >= 0
GROUP BY ROLLUP (client_id, campaign_id)
HAVING count(*) > 0
