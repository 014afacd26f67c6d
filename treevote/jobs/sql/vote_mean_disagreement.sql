-- Rows where vote and mean call different classes, and tied votes.
WITH clean AS (
  SELECT s.config_id, s.row_id, s.label, s.probs, c.num_models, lower(trim(c.aggregation)) AS aggregation
  FROM (SELECT * FROM member_scores QUALIFY row_number() OVER (PARTITION BY config_id, row_id ORDER BY label) = 1) AS s
  JOIN ensemble_configs AS c USING (config_id)
  WHERE s.label IS NOT NULL AND len(s.probs) = c.num_models
    AND len(list_filter(s.probs, lambda p: p IS NULL OR (lower(CAST(p AS VARCHAR)) LIKE '%nan%'))) = 0
)
SELECT config_id, count(*) AS rows,
  CAST(count(*) FILTER (WHERE (len(list_filter(probs, lambda p: p >= 0.5)) / len(probs) >= 0.5) <> (list_reduce(probs, lambda a, b: a + b) / len(probs) >= 0.5)) AS BIGINT) AS disagree,
  CAST(count(*) FILTER (WHERE 2 * len(list_filter(probs, lambda p: p >= 0.5)) = num_models) AS BIGINT) AS ties
FROM clean GROUP BY config_id
