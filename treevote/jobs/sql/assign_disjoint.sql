-- Train row i to model i mod 10.
WITH examples AS (
  SELECT *, row_number() OVER (ORDER BY event_id) - 1 AS row_id, count(*) OVER () AS n
  FROM (SELECT * FROM collisions QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at) = 1) AS d
  WHERE label IN (0.0, 1.0) AND NOT (f1 IS NULL OR f2 IS NULL OR f3 IS NULL OR f4 IS NULL OR f5 IS NULL OR f6 IS NULL OR f7 IS NULL OR f8 IS NULL OR f9 IS NULL OR f10 IS NULL OR f11 IS NULL OR f12 IS NULL OR f13 IS NULL OR f14 IS NULL OR f15 IS NULL OR f16 IS NULL OR f17 IS NULL OR f18 IS NULL OR f19 IS NULL OR f20 IS NULL OR f21 IS NULL OR f22 IS NULL OR f23 IS NULL OR f24 IS NULL OR f25 IS NULL OR f26 IS NULL OR f27 IS NULL OR f28 IS NULL) AND NOT ((lower(CAST(f1 AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(f2 AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(f3 AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(f4 AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(f5 AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(f6 AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(f7 AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(f8 AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(f9 AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(f10 AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(f11 AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(f12 AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(f13 AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(f14 AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(f15 AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(f16 AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(f17 AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(f18 AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(f19 AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(f20 AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(f21 AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(f22 AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(f23 AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(f24 AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(f25 AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(f26 AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(f27 AS VARCHAR)) LIKE '%nan%') OR (lower(CAST(f28 AS VARCHAR)) LIKE '%nan%'))
)
SELECT CAST(row_id AS BIGINT) AS row_id, CAST(row_id % 10 AS INTEGER) AS model_id
FROM examples WHERE row_id < n - n // 10
