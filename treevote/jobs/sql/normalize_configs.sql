-- Normalised settings and the first failing check.
WITH c AS (
  SELECT config_id, num_models, max_depth, max_nodes, node_size,
    lower(trim(sampling)) AS sampling,
    CASE WHEN lower(trim(sampling)) = 'disjoint' THEN NULL ELSE fraction END AS fraction,
    lower(trim(aggregation)) AS aggregation, grid
  FROM ensemble_configs
), r AS (
  SELECT *, CASE
    WHEN num_models IS NULL OR num_models < 1 THEN 'num_models'
    WHEN max_depth IS NULL OR max_nodes IS NULL OR node_size IS NULL OR max_depth < 1 OR max_nodes < 1 OR node_size < 1 THEN 'tree_limits'
    WHEN sampling IS NULL OR sampling NOT IN ('disjoint', 'bagged') THEN 'sampling'
    WHEN sampling = 'bagged' AND (fraction IS NULL OR fraction <= 0 OR (lower(CAST(fraction AS VARCHAR)) LIKE '%nan%')) THEN 'fraction'
    WHEN aggregation IS NULL OR aggregation NOT IN ('vote', 'mean') THEN 'aggregation'
  END AS reason FROM c
)
SELECT config_id, num_models, max_depth, max_nodes, node_size, sampling, fraction, aggregation, grid,
  reason IS NULL AS valid, reason
FROM r
