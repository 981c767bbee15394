-- Pearson correlation of each history feature with the label, ranked by signed value.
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
c AS (
  SELECT 'active_lags' AS feature, CASE WHEN max(active_lags) = min(active_lags) OR max(label) = min(label) THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(active_lags, label) / (stddev_samp(active_lags) * stddev_samp(label)))) END AS correlation FROM h
  UNION ALL
  SELECT 'inactive_lags' AS feature, CASE WHEN max(inactive_lags) = min(inactive_lags) OR max(label) = min(label) THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(inactive_lags, label) / (stddev_samp(inactive_lags) * stddev_samp(label)))) END AS correlation FROM h
  UNION ALL
  SELECT 'lines_sum' AS feature, CASE WHEN max(lines_sum) = min(lines_sum) OR max(label) = min(label) THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(lines_sum, label) / (stddev_samp(lines_sum) * stddev_samp(label)))) END AS correlation FROM h
  UNION ALL
  SELECT 'lines_mean' AS feature, CASE WHEN max(lines_mean) = min(lines_mean) OR max(label) = min(label) THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(lines_mean, label) / (stddev_samp(lines_mean) * stddev_samp(label)))) END AS correlation FROM h
  UNION ALL
  SELECT 'qty_sum' AS feature, CASE WHEN max(qty_sum) = min(qty_sum) OR max(label) = min(label) THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(qty_sum, label) / (stddev_samp(qty_sum) * stddev_samp(label)))) END AS correlation FROM h
  UNION ALL
  SELECT 'qty_mean' AS feature, CASE WHEN max(qty_mean) = min(qty_mean) OR max(label) = min(label) THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(qty_mean, label) / (stddev_samp(qty_mean) * stddev_samp(label)))) END AS correlation FROM h
  UNION ALL
  SELECT 'qty_max' AS feature, CASE WHEN max(qty_max) = min(qty_max) OR max(label) = min(label) THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(qty_max, label) / (stddev_samp(qty_max) * stddev_samp(label)))) END AS correlation FROM h
  UNION ALL
  SELECT 'qty_diff_max_mean' AS feature, CASE WHEN max(qty_diff_max_mean) = min(qty_diff_max_mean) OR max(label) = min(label) THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(qty_diff_max_mean, label) / (stddev_samp(qty_diff_max_mean) * stddev_samp(label)))) END AS correlation FROM h
)
SELECT feature, CAST(correlation AS DOUBLE) AS correlation,
       CAST(row_number() OVER (ORDER BY correlation DESC NULLS LAST, feature) AS INTEGER) AS rank
FROM c
