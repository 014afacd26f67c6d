-- Dense rank of every distinct event_id.
SELECT event_id, CAST(row_number() OVER (ORDER BY event_id) - 1 AS BIGINT) AS row_id
FROM (SELECT DISTINCT event_id FROM collisions) AS d
