-- Lifecycle status per customer and season: churn, retained, regained, new (first match wins).
WITH q AS (
  SELECT * FROM order_lines
  WHERE product_group = 'Corn' AND quantity > 0 AND customer_id IS NOT NULL AND season IS NOT NULL
),
b AS (SELECT min(season) AS lo, max(season) AS hi FROM q),
t AS (SELECT customer_id, season, sum(quantity) AS quantity FROM q GROUP BY customer_id, season),
y AS (SELECT unnest(range((SELECT lo FROM b) + 1, (SELECT hi FROM b) + 1)) AS season),
c AS (SELECT DISTINCT customer_id FROM q),
g AS (
  SELECT c.customer_id, y.season,
         cur.quantity AS q_now, prev.quantity AS q_prev,
         EXISTS (SELECT 1 FROM t e WHERE e.customer_id = c.customer_id AND e.season < y.season - 1) AS earlier
  FROM c CROSS JOIN y
  LEFT JOIN t cur ON cur.customer_id = c.customer_id AND cur.season = y.season
  LEFT JOIN t prev ON prev.customer_id = c.customer_id AND prev.season = y.season - 1
)
SELECT customer_id, CAST(season AS INTEGER) AS season,
       CASE WHEN q_now IS NULL AND q_prev IS NOT NULL THEN 'churn'
            WHEN q_now IS NOT NULL AND q_prev IS NOT NULL THEN 'retained'
            WHEN q_now IS NOT NULL AND earlier THEN 'regained'
            ELSE 'new' END AS status,
       CAST(CASE WHEN q_now IS NULL THEN q_prev ELSE q_now END AS DOUBLE) AS quantity
FROM g WHERE q_now IS NOT NULL OR q_prev IS NOT NULL
