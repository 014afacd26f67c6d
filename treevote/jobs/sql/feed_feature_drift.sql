WITH packed AS (
    SELECT DISTINCT event_id, label, [f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11, f12, f13, f14, f15, f16, f17, f18, f19, f20, f21, f22, f23, f24, f25, f26, f27, f28] AS features
    FROM collisions
), examples AS (
    SELECT unnest(features) AS value, unnest(range(1, 29)) AS place
    FROM packed
    WHERE label IN (0, 1) AND len(list_filter(features, lambda x: x IS NOT NULL AND NOT isnan(x))) = 28
), arrivals AS (
    SELECT site, features, row_number() OVER (PARTITION BY event_id ORDER BY received_at NULLS LAST) AS copy
    FROM detector_feed
    WHERE len(features) = 28 AND len(list_filter(features, lambda x: x IS NOT NULL AND NOT isnan(x))) = 28
), events AS (
    SELECT site, unnest(features) AS value, unnest(range(1, 29)) AS place
    FROM arrivals
    WHERE copy = 1
), points AS (
    SELECT site, place, value, 1 AS own, 0 AS base FROM events
    UNION ALL
    SELECT site, place, value, 0, 1 FROM examples CROSS JOIN (SELECT DISTINCT site FROM events)
), shares AS (
    SELECT site, place,
        sum(own) OVER whole AS events,
        sum(own) OVER upto / sum(own) OVER whole AS own_share,
        sum(base) OVER upto / sum(base) OVER whole AS base_share
    FROM points
    WINDOW whole AS (PARTITION BY site, place), upto AS (PARTITION BY site, place ORDER BY value)
)
SELECT site, 'f' || place AS feature, max(events)::BIGINT AS events, max(abs(own_share - base_share)) AS drift
FROM shares
GROUP BY site, place
