-- Spelling variants of state names grouped under a letters-only key with the most used spelling.
WITH s AS (
  SELECT state FROM order_lines WHERE state IS NOT NULL
  UNION ALL SELECT state FROM contacts WHERE state IS NOT NULL
),
c AS (
  SELECT state AS raw_state, count(*) AS rows,
         regexp_replace(replace(replace(replace(replace(lower(state), 'ä', 'ae'), 'ö', 'oe'), 'ü', 'ue'), 'ß', 'ss'), '[^a-z]', '', 'g') AS state_key
  FROM s GROUP BY state
),
k AS (
  SELECT state_key, raw_state AS canonical FROM (
    SELECT *, row_number() OVER (PARTITION BY state_key ORDER BY rows DESC, raw_state) AS rn FROM c) WHERE rn = 1
)
SELECT c.state_key, c.raw_state, CAST(c.rows AS BIGINT) AS rows, k.canonical
FROM c JOIN k ON k.state_key = c.state_key WHERE c.state_key <> ''
