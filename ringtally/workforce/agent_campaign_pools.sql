WITH RECURSIVE serves AS (
    SELECT agent_id, campaign_id
    FROM ({{operators/calls}})
    WHERE was_answered AND agent_id <> '' AND campaign_id IS NOT NULL
    GROUP BY agent_id, campaign_id
    HAVING count(*) >= 3
), reaches(campaign_id, reached) AS (
    SELECT campaign_id, campaign_id FROM serves
    UNION
    SELECT r.campaign_id, b.campaign_id
    FROM reaches r JOIN serves a ON a.campaign_id = r.reached JOIN serves b ON b.agent_id = a.agent_id
), pooled AS (
    FROM serves JOIN (SELECT campaign_id, min(reached) AS pool_id FROM reaches GROUP BY ALL) USING (campaign_id)
)
SELECT DISTINCT
    campaign_id,
    count(*) OVER (PARTITION BY campaign_id) AS agents,
    pool_id,
    count(DISTINCT campaign_id) OVER (PARTITION BY pool_id) AS pool_campaigns,
    count(DISTINCT agent_id) OVER (PARTITION BY pool_id) AS pool_agents
FROM pooled
