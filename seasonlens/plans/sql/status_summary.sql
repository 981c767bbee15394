-- Customers and quantity statistics per season and lifecycle status; absent statuses are NULL.
WITH q AS (
  SELECT * FROM order_lines
  WHERE product_group = 'Corn' AND quantity > 0 AND customer_id IS NOT NULL AND season IS NOT NULL
),
b AS (SELECT min(season) AS lo, max(season) AS hi FROM q),
t AS (SELECT customer_id, season, sum(quantity) AS quantity FROM q GROUP BY customer_id, season),
y AS (SELECT unnest(range((SELECT lo FROM b) + 1, (SELECT hi FROM b) + 1)) AS season),
c AS (SELECT DISTINCT customer_id FROM q),
g AS (
  SELECT c.customer_id, y.season, cur.quantity AS q_now, prev.quantity AS q_prev,
         EXISTS (SELECT 1 FROM t e WHERE e.customer_id = c.customer_id AND e.season < y.season - 1) AS earlier
  FROM c CROSS JOIN y
  LEFT JOIN t cur ON cur.customer_id = c.customer_id AND cur.season = y.season
  LEFT JOIN t prev ON prev.customer_id = c.customer_id AND prev.season = y.season - 1
),
st AS (
  SELECT season,
         CASE WHEN q_now IS NULL THEN 'churn' WHEN q_prev IS NOT NULL THEN 'retained'
              WHEN earlier THEN 'regained' ELSE 'new' END AS status,
         CASE WHEN q_now IS NULL THEN q_prev ELSE q_now END AS quantity
  FROM g WHERE q_now IS NOT NULL OR q_prev IS NOT NULL
),
a AS (
  SELECT season, status, count(*) AS customers, sum(quantity) AS qty_sum, avg(quantity) AS qty_mean,
         max(quantity) AS qty_max, min(quantity) AS qty_min
  FROM st GROUP BY season, status
),
grid AS (
  SELECT y.season, s.status FROM y
  CROSS JOIN (VALUES ('new'), ('retained'), ('regained'), ('churn')) AS s(status)
)
SELECT CAST(grid.season AS INTEGER) AS season, grid.status, CAST(a.customers AS BIGINT) AS customers,
       CAST(a.qty_sum AS DOUBLE) AS qty_sum, CAST(a.qty_mean AS DOUBLE) AS qty_mean,
       CAST(a.qty_max AS DOUBLE) AS qty_max, CAST(a.qty_min AS DOUBLE) AS qty_min
FROM grid LEFT JOIN a ON a.season = grid.season AND a.status = grid.status
