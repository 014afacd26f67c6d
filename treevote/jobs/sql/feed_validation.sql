-- First problem of every feed row.
SELECT event_id, received_at, CASE
    WHEN features IS NULL THEN 'null_features'
    WHEN len(features) <> 28 THEN 'wrong_length'
    WHEN len(list_filter(features, lambda x: x IS NULL OR (lower(CAST(x AS VARCHAR)) LIKE '%nan%'))) > 0 THEN 'nan_feature'
    WHEN received_at < emitted_at THEN 'clock_ahead'
    WHEN row_number() OVER (PARTITION BY event_id ORDER BY received_at) > 1 THEN 'redelivered'
    ELSE 'ok' END AS status
FROM detector_feed
