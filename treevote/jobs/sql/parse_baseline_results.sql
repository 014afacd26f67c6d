-- Baseline results per series and model.
SELECT DISTINCT
  split_part(regexp_extract(log_file, 'logs/([^/]+)/', 1), '-', 1) AS series,
  regexp_extract(line, '(?:^| )model=([^ ]*)', 1) AS model,
  TRY_CAST(regexp_extract(line, '(?:^| )trainSeconds=([^ ]*)', 1) AS DOUBLE) AS train_seconds,
  TRY_CAST(regexp_extract(line, '(?:^| )accuracy=([^ ]*)', 1) AS DOUBLE) AS accuracy,
  TRY_CAST(regexp_extract(line, '(?:^| )auc=([^ ]*)', 1) AS DOUBLE) AS auc
FROM sweep_logs WHERE starts_with(line, 'RESULT model=')
