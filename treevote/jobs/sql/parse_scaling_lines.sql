-- Timing summary of each sweep run.
SELECT DISTINCT
  regexp_extract(line, '(?:^| )label=([^ ]*)', 1) AS run_label,
  regexp_extract(line, '(?:^| )mode=([^ ]*)', 1) AS mode,
  TRY_CAST(regexp_extract(line, '(?:^| )trainRows=([^ ]*)', 1) AS BIGINT) AS train_rows,
  TRY_CAST(regexp_extract(line, '(?:^| )sweepSize=([^ ]*)', 1) AS INTEGER) AS sweep_size,
  TRY_CAST(regexp_extract(line, '(?:^| )trainingPasses=([^ ]*)', 1) AS INTEGER) AS training_passes,
  TRY_CAST(regexp_extract(line, '(?:^| )elapsedSeconds=([^ ]*)', 1) AS DOUBLE) AS elapsed_seconds
FROM sweep_logs WHERE starts_with(line, 'SCALING label=')
