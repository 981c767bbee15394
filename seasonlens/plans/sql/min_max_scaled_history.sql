-- History features scaled with minimum and maximum of the seasons before the latest.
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
h AS (SELECT l.customer_id, CAST(l.season AS INTEGER) AS season,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM t x WHERE x.customer_id = l.customer_id AND x.season = l.season) THEN 1 ELSE 0 END AS INTEGER) AS label,
       CAST(count(*) FILTER (WHERE q > 0) AS INTEGER) AS active_lags,
       CAST(6 - count(*) FILTER (WHERE q > 0) AS INTEGER) AS inactive_lags,
       CAST(sum(n) AS BIGINT) AS lines_sum,
       CAST(avg(n) AS DOUBLE) AS lines_mean,
       CAST(sum(q) AS DOUBLE) AS qty_sum,
       CAST(avg(q) AS DOUBLE) AS qty_mean,
       CAST(max(q) AS DOUBLE) AS qty_max,
       CAST(max(q) - avg(q) AS DOUBLE) AS qty_diff_max_mean
FROM l GROUP BY l.customer_id, l.season),
bnd AS (SELECT min(active_lags) AS lo_active_lags, max(active_lags) AS hi_active_lags, min(inactive_lags) AS lo_inactive_lags, max(inactive_lags) AS hi_inactive_lags, min(lines_sum) AS lo_lines_sum, max(lines_sum) AS hi_lines_sum, min(lines_mean) AS lo_lines_mean, max(lines_mean) AS hi_lines_mean, min(qty_sum) AS lo_qty_sum, max(qty_sum) AS hi_qty_sum, min(qty_mean) AS lo_qty_mean, max(qty_mean) AS hi_qty_mean, min(qty_max) AS lo_qty_max, max(qty_max) AS hi_qty_max, min(qty_diff_max_mean) AS lo_qty_diff_max_mean, max(qty_diff_max_mean) AS hi_qty_diff_max_mean FROM h WHERE season < (SELECT hi FROM b))
SELECT customer_id, season,
       CAST(CASE WHEN hi_active_lags = lo_active_lags THEN 0 ELSE (active_lags - lo_active_lags) / (hi_active_lags - lo_active_lags) END AS DOUBLE) AS active_lags,
       CAST(CASE WHEN hi_inactive_lags = lo_inactive_lags THEN 0 ELSE (inactive_lags - lo_inactive_lags) / (hi_inactive_lags - lo_inactive_lags) END AS DOUBLE) AS inactive_lags,
       CAST(CASE WHEN hi_lines_sum = lo_lines_sum THEN 0 ELSE (lines_sum - lo_lines_sum) / (hi_lines_sum - lo_lines_sum) END AS DOUBLE) AS lines_sum,
       CAST(CASE WHEN hi_lines_mean = lo_lines_mean THEN 0 ELSE (lines_mean - lo_lines_mean) / (hi_lines_mean - lo_lines_mean) END AS DOUBLE) AS lines_mean,
       CAST(CASE WHEN hi_qty_sum = lo_qty_sum THEN 0 ELSE (qty_sum - lo_qty_sum) / (hi_qty_sum - lo_qty_sum) END AS DOUBLE) AS qty_sum,
       CAST(CASE WHEN hi_qty_mean = lo_qty_mean THEN 0 ELSE (qty_mean - lo_qty_mean) / (hi_qty_mean - lo_qty_mean) END AS DOUBLE) AS qty_mean,
       CAST(CASE WHEN hi_qty_max = lo_qty_max THEN 0 ELSE (qty_max - lo_qty_max) / (hi_qty_max - lo_qty_max) END AS DOUBLE) AS qty_max,
       CAST(CASE WHEN hi_qty_diff_max_mean = lo_qty_diff_max_mean THEN 0 ELSE (qty_diff_max_mean - lo_qty_diff_max_mean) / (hi_qty_diff_max_mean - lo_qty_diff_max_mean) END AS DOUBLE) AS qty_diff_max_mean
FROM h CROSS JOIN bnd
