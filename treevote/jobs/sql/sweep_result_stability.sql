-- Spread of each configuration's AUC over the runs of its series.
WITH pairs AS (
  SELECT DISTINCT line, map_from_entries(list_transform(list_filter(string_split(line, ' '), lambda x: contains(x, '=')),
    lambda x: {'k': split_part(x, '=', 1), 'v': split_part(x, '=', 2)})) AS m
  FROM sweep_logs WHERE starts_with(line, 'RESULT label=')
), r AS (
  SELECT m['label'] AS label, TRY_CAST(m['numModels'] AS INTEGER) AS num_models, TRY_CAST(m['maxDepth'] AS INTEGER) AS max_depth,
    TRY_CAST(m['maxNodes'] AS INTEGER) AS max_nodes, m['sampling'] AS s, m['aggregation'] AS a, TRY_CAST(m['auc'] AS DOUBLE) AS auc
  FROM pairs
  WHERE regexp_full_match(m['auc'], '[0-9]+([.][0-9]+)?') AND regexp_full_match(m['accuracy'], '[0-9]+([.][0-9]+)?')
    AND m['trainRows'] IS NOT NULL AND m['testRows'] IS NOT NULL
)
SELECT split_part(label, '-', 1) AS series, num_models, max_depth, max_nodes,
  CASE WHEN s = 'Disjoint' THEN 'disjoint' ELSE 'bagged' END AS sampling,
  TRY_CAST(regexp_extract(s, '[(](.*)[)]', 1) AS DOUBLE) AS fraction,
  CASE a WHEN 'MajorityVote' THEN 'vote' ELSE 'mean' END AS aggregation,
  count(DISTINCT label) AS runs, min(auc) AS min_auc, max(auc) AS max_auc, max(auc) - min(auc) AS spread
FROM r GROUP BY ALL
