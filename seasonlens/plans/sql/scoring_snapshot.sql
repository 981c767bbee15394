-- Lag snapshot for the season after the latest one, for customers active in the latest season.
WITH q AS (
  SELECT * FROM order_lines
  WHERE product_group = 'Corn' AND quantity > 0 AND customer_id IS NOT NULL AND season IS NOT NULL
),
b AS (SELECT min(season) AS lo, max(season) AS hi FROM q),
t AS (SELECT customer_id, season, sum(quantity) AS qty FROM q GROUP BY customer_id, season),
r AS (SELECT customer_id, season + 1 AS season FROM t WHERE season = (SELECT hi FROM b)),
k AS (SELECT unnest(range(1, 7)) AS k),
l AS (
  SELECT r.customer_id, r.season, k.k,
         CASE WHEN r.season - k.k < (SELECT lo FROM b) THEN NULL ELSE coalesce(t.qty, 0) END AS q
  FROM r CROSS JOIN k LEFT JOIN t ON t.customer_id = r.customer_id AND t.season = r.season - k.k
)
SELECT customer_id, CAST(season AS INTEGER) AS season,
       CAST(max(q) FILTER (WHERE k = 1) AS DOUBLE) AS qty_lag1, CAST(max(q) FILTER (WHERE k = 2) AS DOUBLE) AS qty_lag2,
       CAST(max(q) FILTER (WHERE k = 3) AS DOUBLE) AS qty_lag3, CAST(max(q) FILTER (WHERE k = 4) AS DOUBLE) AS qty_lag4,
       CAST(max(q) FILTER (WHERE k = 5) AS DOUBLE) AS qty_lag5, CAST(max(q) FILTER (WHERE k = 6) AS DOUBLE) AS qty_lag6,
       CAST(count(*) FILTER (WHERE q > 0) AS INTEGER) AS active_lags,
       CAST(NULL AS INTEGER) AS label
FROM l GROUP BY customer_id, season
