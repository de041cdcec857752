WITH ranges(time_range, low, high) AS (VALUES
    ('0_5', -2147483648, 5), ('6_10', 6, 10), ('11_15', 11, 15), ('16_20', 16, 20), ('21_25', 21, 25),
    ('26_30', 26, 30), ('31_40', 31, 40), ('41_50', 41, 50), ('51_60', 51, 60), ('61_120', 61, 120),
    ('121_180', 121, 180), ('181_240', 181, 240), ('241_300', 241, 300), ('over_300', 301, 2147483647)
)
SELECT
    client_id,
    campaign_label AS campaign_name,
    direction,
    r.time_range,
    count(*) FILTER (NOT was_answered AND talk_time BETWEEN r.low AND r.high) AS abandoned,
    abandoned / count(*) AS share_of_calls,
    abandoned / nullif(count(*) FILTER (NOT was_answered), 0) AS share_of_unanswered
FROM (SELECT *, unnest((SELECT list(ranges) FROM ranges)) AS r FROM ({{operators/calls}}))
GROUP BY client_id, campaign_label, direction, r.time_range
