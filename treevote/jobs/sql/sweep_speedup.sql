-- Speedup of 4- and 8-node sweeps over the 2-node sweep of the same series.
WITH s AS (
  SELECT DISTINCT regexp_extract(line, '(?:^| )label=([^ ]*)', 1) AS run_label, regexp_extract(line, '(?:^| )mode=([^ ]*)', 1) AS mode,
    TRY_CAST(regexp_extract(line, '(?:^| )sweepSize=([^ ]*)', 1) AS INTEGER) AS sweep_size,
    TRY_CAST(regexp_extract(line, '(?:^| )elapsedSeconds=([^ ]*)', 1) AS DOUBLE) AS elapsed_seconds
  FROM sweep_logs WHERE starts_with(line, 'SCALING label=')
), r AS (
  SELECT regexp_extract(run_label, '^(.*)-([0-9]+)node$', 1) AS series,
    TRY_CAST(regexp_extract(run_label, '^(.*)-([0-9]+)node$', 2) AS INTEGER) AS nodes, mode, elapsed_seconds, sweep_size
  FROM s
)
SELECT r.series, r.nodes, r.mode, r.elapsed_seconds, b.elapsed_seconds / r.elapsed_seconds AS speedup,
  r.elapsed_seconds / r.sweep_size AS seconds_per_config
FROM r JOIN (SELECT series, elapsed_seconds FROM r WHERE nodes = 2) AS b USING (series)
WHERE r.series <> '' AND r.nodes IS NOT NULL
