-- Pairs of configurations on common rows: AUC of both and the error of their difference.
WITH clean AS (
  SELECT s.config_id, s.row_id, s.label,
    CASE lower(trim(c.aggregation)) WHEN 'vote' THEN len(list_filter(s.probs, lambda p: p >= 0.5)) / len(s.probs)
      WHEN 'mean' THEN list_reduce(s.probs, lambda a, b: a + b) / len(s.probs) END AS score
  FROM (SELECT * FROM member_scores QUALIFY row_number() OVER (PARTITION BY config_id, row_id ORDER BY label) = 1) AS s
  JOIN ensemble_configs AS c USING (config_id)
  WHERE s.label IN (0, 1) AND len(s.probs) = c.num_models
    AND len(list_filter(s.probs, lambda p: p IS NULL OR (lower(CAST(p AS VARCHAR)) LIKE '%nan%'))) = 0
), pairs AS (
  SELECT a.config_id AS config_a, b.config_id AS config_b, a.label = 1 AS y, a.score AS sa, b.score AS sb
  FROM clean AS a JOIN clean AS b ON a.row_id = b.row_id AND a.label = b.label AND a.config_id < b.config_id
  WHERE a.score IS NOT NULL AND b.score IS NOT NULL
), placed AS (
  SELECT config_a, config_b, y,
    CASE WHEN y THEN (count(*) FILTER (WHERE NOT y) OVER ua - count(*) FILTER (WHERE NOT y) OVER ta / 2) / count(*) FILTER (WHERE NOT y) OVER p
      ELSE 1 - (count(*) FILTER (WHERE y) OVER ua - count(*) FILTER (WHERE y) OVER ta / 2) / count(*) FILTER (WHERE y) OVER p END AS pa,
    CASE WHEN y THEN (count(*) FILTER (WHERE NOT y) OVER ub - count(*) FILTER (WHERE NOT y) OVER tb / 2) / count(*) FILTER (WHERE NOT y) OVER p
      ELSE 1 - (count(*) FILTER (WHERE y) OVER ub - count(*) FILTER (WHERE y) OVER tb / 2) / count(*) FILTER (WHERE y) OVER p END AS pb
  FROM pairs
  WINDOW p AS (PARTITION BY config_a, config_b), ua AS (PARTITION BY config_a, config_b ORDER BY sa), ub AS (PARTITION BY config_a, config_b ORDER BY sb),
    ta AS (PARTITION BY config_a, config_b, sa), tb AS (PARTITION BY config_a, config_b, sb)
), measured AS (
  SELECT config_a, config_b, count(*) FILTER (WHERE y) AS positives, count(*) FILTER (WHERE NOT y) AS negatives,
    avg(pa) FILTER (WHERE y) AS auc_a, avg(pb) FILTER (WHERE y) AS auc_b,
    var_samp(pb - pa) FILTER (WHERE y) AS vp, var_samp(pb - pa) FILTER (WHERE NOT y) AS vn
  FROM placed GROUP BY config_a, config_b
)
SELECT config_a, config_b, positives, negatives, auc_a, auc_b, sqrt(vp / positives + vn / negatives) AS std_error,
  abs(auc_b - auc_a) > 1.96 * sqrt(vp / positives + vn / negatives) AS differs
FROM measured WHERE positives >= 2 AND negatives >= 2
