WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY client_id, campaign_id) AS audience
    FROM (SELECT DISTINCT client_id, campaign_id, caller FROM ({{operators/calls}}) WHERE caller IS NOT NULL)
)
SELECT
    a.client_id,
    a.campaign_id AS campaign_a, b.campaign_id AS campaign_b,
    a.audience AS callers_a, b.audience AS callers_b,
    count(*) AS shared_callers,
    count(*) / (a.audience + b.audience - count(*)) AS jaccard
FROM members a
JOIN members b ON a.client_id = b.client_id AND a.caller = b.caller AND a.campaign_id < b.campaign_id
GROUP BY 1, 2, 3, 4, 5
