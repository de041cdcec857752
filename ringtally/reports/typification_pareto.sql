WITH wordings AS (
    SELECT client_id, coalesce(outcome_code, 'NONE') AS code, typification_desc, count(*) AS n
    FROM ({{operators/calls}})
    WHERE was_answered
    GROUP BY ALL
), codes AS (
    SELECT
        client_id, code, sum(n)::BIGINT AS calls,
        first(typification_desc ORDER BY n DESC, typification_desc) FILTER (typification_desc IS NOT NULL) AS usual_description
    FROM wordings
    GROUP BY ALL
)
SELECT
    client_id, code, calls,
    (row_number() OVER ranked)::INT AS place,
    calls / sum(calls) OVER (PARTITION BY client_id) AS share,
    sum(calls) OVER ranked / sum(calls) OVER (PARTITION BY client_id) AS cumulative_share,
    usual_description
FROM codes
WINDOW ranked AS (PARTITION BY client_id ORDER BY calls DESC, code)
