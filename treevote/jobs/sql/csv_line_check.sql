-- Status of every raw CSV line, first that applies.
WITH t AS (
  SELECT line_id, trim(line, ' ' || chr(13)) AS text FROM csv_lines
), f AS (
  SELECT line_id, text, list_transform(string_split(text, ','), lambda x: trim(x, ' ' || chr(13))) AS tok FROM t
)
SELECT line_id, CASE
    WHEN text = '' THEN 'blank'
    WHEN tok[1] = 'label' THEN 'header'
    WHEN len(tok) < 29 THEN 'short'
    WHEN len(tok) > 29 THEN 'long'
    WHEN len(list_filter(tok, lambda x: NOT regexp_full_match(x, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'))) > 0 THEN 'unreadable'
    WHEN TRY_CAST(tok[1] AS DOUBLE) NOT IN (0.0, 1.0) THEN 'bad_label'
    ELSE 'ok' END AS status
FROM f
