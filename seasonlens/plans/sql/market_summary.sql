-- One row per season: status counts and quantity statistics, their growth and churn ratios.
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
),
ss AS (
  SELECT grid.season, grid.status, a.customers, a.qty_sum, a.qty_mean, a.qty_max, a.qty_min
  FROM grid LEFT JOIN a ON a.season = grid.season AND a.status = grid.status
),
w AS (
  SELECT season,
         max(customers) FILTER (WHERE status = 'new') AS new_customers,
         max(qty_sum) FILTER (WHERE status = 'new') AS new_qty_sum,
         max(qty_mean) FILTER (WHERE status = 'new') AS new_qty_mean,
         max(qty_max) FILTER (WHERE status = 'new') AS new_qty_max,
         max(qty_min) FILTER (WHERE status = 'new') AS new_qty_min,
         max(customers) FILTER (WHERE status = 'retained') AS retained_customers,
         max(qty_sum) FILTER (WHERE status = 'retained') AS retained_qty_sum,
         max(qty_mean) FILTER (WHERE status = 'retained') AS retained_qty_mean,
         max(qty_max) FILTER (WHERE status = 'retained') AS retained_qty_max,
         max(qty_min) FILTER (WHERE status = 'retained') AS retained_qty_min,
         max(customers) FILTER (WHERE status = 'regained') AS regained_customers,
         max(qty_sum) FILTER (WHERE status = 'regained') AS regained_qty_sum,
         max(qty_mean) FILTER (WHERE status = 'regained') AS regained_qty_mean,
         max(qty_max) FILTER (WHERE status = 'regained') AS regained_qty_max,
         max(qty_min) FILTER (WHERE status = 'regained') AS regained_qty_min,
         max(customers) FILTER (WHERE status = 'churn') AS churn_customers,
         max(qty_sum) FILTER (WHERE status = 'churn') AS churn_qty_sum,
         max(qty_mean) FILTER (WHERE status = 'churn') AS churn_qty_mean,
         max(qty_max) FILTER (WHERE status = 'churn') AS churn_qty_max,
         max(qty_min) FILTER (WHERE status = 'churn') AS churn_qty_min
  FROM ss GROUP BY season
)
SELECT CAST(w.season AS INTEGER) AS season,
       CAST(w.new_customers AS BIGINT) AS new_customers,
       CAST(w.new_qty_sum AS DOUBLE) AS new_qty_sum,
       CAST(w.new_qty_mean AS DOUBLE) AS new_qty_mean,
       CAST(w.new_qty_max AS DOUBLE) AS new_qty_max,
       CAST(w.new_qty_min AS DOUBLE) AS new_qty_min,
       CAST(w.retained_customers AS BIGINT) AS retained_customers,
       CAST(w.retained_qty_sum AS DOUBLE) AS retained_qty_sum,
       CAST(w.retained_qty_mean AS DOUBLE) AS retained_qty_mean,
       CAST(w.retained_qty_max AS DOUBLE) AS retained_qty_max,
       CAST(w.retained_qty_min AS DOUBLE) AS retained_qty_min,
       CAST(w.regained_customers AS BIGINT) AS regained_customers,
       CAST(w.regained_qty_sum AS DOUBLE) AS regained_qty_sum,
       CAST(w.regained_qty_mean AS DOUBLE) AS regained_qty_mean,
       CAST(w.regained_qty_max AS DOUBLE) AS regained_qty_max,
       CAST(w.regained_qty_min AS DOUBLE) AS regained_qty_min,
       CAST(w.churn_customers AS BIGINT) AS churn_customers,
       CAST(w.churn_qty_sum AS DOUBLE) AS churn_qty_sum,
       CAST(w.churn_qty_mean AS DOUBLE) AS churn_qty_mean,
       CAST(w.churn_qty_max AS DOUBLE) AS churn_qty_max,
       CAST(w.churn_qty_min AS DOUBLE) AS churn_qty_min,
       CAST((w.new_customers - p.new_customers) / nullif(p.new_customers, 0) AS DOUBLE) AS new_customers_vs_previous,
       CAST((w.new_qty_sum - p.new_qty_sum) / nullif(p.new_qty_sum, 0) AS DOUBLE) AS new_qty_sum_vs_previous,
       CAST((w.retained_customers - p.retained_customers) / nullif(p.retained_customers, 0) AS DOUBLE) AS retained_customers_vs_previous,
       CAST((w.retained_qty_sum - p.retained_qty_sum) / nullif(p.retained_qty_sum, 0) AS DOUBLE) AS retained_qty_sum_vs_previous,
       CAST((w.regained_customers - p.regained_customers) / nullif(p.regained_customers, 0) AS DOUBLE) AS regained_customers_vs_previous,
       CAST((w.regained_qty_sum - p.regained_qty_sum) / nullif(p.regained_qty_sum, 0) AS DOUBLE) AS regained_qty_sum_vs_previous,
       CAST((w.churn_customers - p.churn_customers) / nullif(p.churn_customers, 0) AS DOUBLE) AS churn_customers_vs_previous,
       CAST((w.churn_qty_sum - p.churn_qty_sum) / nullif(p.churn_qty_sum, 0) AS DOUBLE) AS churn_qty_sum_vs_previous,
       CAST(w.churn_customers / nullif(w.retained_customers, 0) AS DOUBLE) AS churn_vs_retained,
       CAST(w.churn_customers / nullif(CASE WHEN w.new_customers IS NULL AND w.retained_customers IS NULL AND w.regained_customers IS NULL THEN NULL
            ELSE coalesce(w.new_customers, 0) + coalesce(w.retained_customers, 0) + coalesce(w.regained_customers, 0) END, 0) AS DOUBLE) AS churn_vs_others
FROM w LEFT JOIN w p ON p.season = w.season - 1
