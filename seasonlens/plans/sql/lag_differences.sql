-- Season-on-season differences (older minus newer) of quantity and line counts over six lags.
WITH q AS (
  SELECT * FROM order_lines
  WHERE product_group = 'Corn' AND quantity > 0 AND customer_id IS NOT NULL AND season IS NOT NULL
),
b AS (SELECT min(season) AS lo, max(season) AS hi FROM q),
t AS (SELECT customer_id, season, count(*) AS n, sum(quantity) AS qty FROM q GROUP BY customer_id, season),
r AS (SELECT customer_id, season + 1 AS season FROM t WHERE season + 1 <= (SELECT hi FROM b)),
k AS (SELECT unnest(range(1, 7)) AS k),
l AS (
  SELECT r.customer_id, r.season, k.k,
         CASE WHEN r.season - k.k < (SELECT lo FROM b) THEN NULL ELSE coalesce(t.qty, 0) END AS q,
         CASE WHEN r.season - k.k < (SELECT lo FROM b) THEN NULL ELSE coalesce(t.n, 0) END AS n
  FROM r CROSS JOIN k LEFT JOIN t ON t.customer_id = r.customer_id AND t.season = r.season - k.k
),
w AS (
  SELECT customer_id, season,
         max(q) FILTER (WHERE k = 1) AS q1, max(q) FILTER (WHERE k = 2) AS q2, max(q) FILTER (WHERE k = 3) AS q3,
         max(q) FILTER (WHERE k = 4) AS q4, max(q) FILTER (WHERE k = 5) AS q5, max(q) FILTER (WHERE k = 6) AS q6,
         max(n) FILTER (WHERE k = 1) AS n1, max(n) FILTER (WHERE k = 2) AS n2, max(n) FILTER (WHERE k = 3) AS n3,
         max(n) FILTER (WHERE k = 4) AS n4, max(n) FILTER (WHERE k = 5) AS n5, max(n) FILTER (WHERE k = 6) AS n6
  FROM l GROUP BY customer_id, season
)
SELECT customer_id, CAST(season AS INTEGER) AS season,
       CAST(q1 AS DOUBLE) AS diff_qty_lag1, CAST(q2 - q1 AS DOUBLE) AS diff_qty_lag2, CAST(q3 - q2 AS DOUBLE) AS diff_qty_lag3,
       CAST(q4 - q3 AS DOUBLE) AS diff_qty_lag4, CAST(q5 - q4 AS DOUBLE) AS diff_qty_lag5, CAST(q6 - q5 AS DOUBLE) AS diff_qty_lag6,
       CAST(n1 AS BIGINT) AS diff_lines_lag1, CAST(n2 - n1 AS BIGINT) AS diff_lines_lag2, CAST(n3 - n2 AS BIGINT) AS diff_lines_lag3,
       CAST(n4 - n3 AS BIGINT) AS diff_lines_lag4, CAST(n5 - n4 AS BIGINT) AS diff_lines_lag5, CAST(n6 - n5 AS BIGINT) AS diff_lines_lag6
FROM w
