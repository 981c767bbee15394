-- Retention label and activity statistics over the six lags of each training row.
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
)
SELECT l.customer_id, CAST(l.season AS INTEGER) AS season,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM t x WHERE x.customer_id = l.customer_id AND x.season = l.season) THEN 1 ELSE 0 END AS INTEGER) AS label,
       CAST(count(*) FILTER (WHERE q > 0) AS INTEGER) AS active_lags,
       CAST(6 - count(*) FILTER (WHERE q > 0) AS INTEGER) AS inactive_lags,
       CAST(sum(n) AS BIGINT) AS lines_sum,
       CAST(avg(n) AS DOUBLE) AS lines_mean,
       CAST(sum(q) AS DOUBLE) AS qty_sum,
       CAST(avg(q) AS DOUBLE) AS qty_mean,
       CAST(max(q) AS DOUBLE) AS qty_max,
       CAST(max(q) - avg(q) AS DOUBLE) AS qty_diff_max_mean
FROM l GROUP BY l.customer_id, l.season
