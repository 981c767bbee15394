-- Retailer activity, quantity and customer statistics over the six seasons before each target season.
WITH q AS (
  SELECT * FROM order_lines
  WHERE product_group = 'Corn' AND quantity > 0 AND customer_id IS NOT NULL AND season IS NOT NULL
),
b AS (SELECT min(season) AS lo, max(season) AS hi FROM q),
t AS (SELECT retailer_id, season, sum(quantity) AS qty, count(DISTINCT customer_id) AS cust FROM q GROUP BY retailer_id, season),
r AS (
  SELECT rt.retailer_id, y.season FROM (SELECT DISTINCT retailer_id FROM q) rt
  CROSS JOIN (SELECT unnest(range((SELECT lo FROM b) + 1, (SELECT hi FROM b) + 1)) AS season) y
),
l AS (
  SELECT r.retailer_id, r.season,
         CASE WHEN r.season - k.k < (SELECT lo FROM b) THEN NULL ELSE coalesce(t.qty, 0) END AS q,
         CASE WHEN r.season - k.k < (SELECT lo FROM b) THEN NULL ELSE coalesce(t.cust, 0) END AS c
  FROM r CROSS JOIN (SELECT unnest(range(1, 7)) AS k) k
  LEFT JOIN t ON t.retailer_id = r.retailer_id AND t.season = r.season - k.k
)
SELECT retailer_id, CAST(season AS INTEGER) AS season, CAST(count(*) FILTER (WHERE q > 0) AS INTEGER) AS active_lags,
       CAST(sum(q) AS DOUBLE) AS qty_sum, CAST(avg(q) AS DOUBLE) AS qty_mean, CAST(max(q) AS DOUBLE) AS qty_max,
       CAST(avg(c) AS DOUBLE) AS customers_mean, CAST(max(c) AS BIGINT) AS customers_max
FROM l GROUP BY retailer_id, season
