-- Share of rows with (score >= 0.5) = label per configuration.
WITH clean AS (
  SELECT s.config_id, s.row_id, s.label, s.probs, c.num_models, lower(trim(c.aggregation)) AS aggregation
  FROM (SELECT * FROM member_scores QUALIFY row_number() OVER (PARTITION BY config_id, row_id ORDER BY label) = 1) AS s
  JOIN ensemble_configs AS c USING (config_id)
  WHERE s.label IS NOT NULL AND len(s.probs) = c.num_models
    AND len(list_filter(s.probs, lambda p: p IS NULL OR (lower(CAST(p AS VARCHAR)) LIKE '%nan%'))) = 0
), scored AS (
  SELECT *, CASE WHEN aggregation = 'vote' THEN len(list_filter(probs, lambda p: p >= 0.5)) / len(probs)
                 WHEN aggregation = 'mean' THEN list_reduce(probs, lambda a, b: a + b) / len(probs) END AS score,
    CASE WHEN aggregation = 'vote' THEN CASE WHEN 2 * len(list_filter(probs, lambda p: p >= 0.5)) > len(probs) THEN 1 ELSE 0 END
         WHEN aggregation = 'mean' THEN CASE WHEN list_reduce(probs, lambda a, b: a + b) / len(probs) >= 0.5 THEN 1 ELSE 0 END END AS prediction
  FROM clean
)
SELECT g.config_id, count(s.score) AS test_count,
  CASE WHEN count(s.score) > 0 THEN sum(CASE WHEN (s.score >= 0.5) = (s.label = 1) THEN 1 ELSE 0 END) / count(s.score) END AS accuracy
FROM (SELECT DISTINCT config_id FROM member_scores) AS g
LEFT JOIN (SELECT * FROM scored WHERE score IS NOT NULL) AS s USING (config_id)
GROUP BY g.config_id
