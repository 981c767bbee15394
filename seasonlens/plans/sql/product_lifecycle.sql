-- Per focus product and season: age, running peak, share of peak, phase and share of the season.
WITH q AS (
  SELECT * FROM order_lines
  WHERE product_group = 'Corn' AND quantity > 0 AND customer_id IS NOT NULL AND season IS NOT NULL
),
b AS (SELECT min(season) AS lo, max(season) AS hi FROM q),
t AS (SELECT product, season, sum(quantity) AS qty FROM q GROUP BY product, season),
g AS (
  SELECT p.product, s.season, coalesce(t.qty, 0) AS quantity
  FROM (SELECT DISTINCT product FROM q) p
  CROSS JOIN (SELECT unnest(range((SELECT lo FROM b), (SELECT hi FROM b) + 1)) AS season) s
  LEFT JOIN t ON t.product = p.product AND t.season = s.season
),
w AS (
  SELECT *,
         min(CASE WHEN quantity > 0 THEN season END) OVER (PARTITION BY product) AS launch,
         max(quantity) OVER (PARTITION BY product ORDER BY season ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS top_q,
         avg(nullif(quantity, 0)) OVER (PARTITION BY product ORDER BY season ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS prev_mean,
         sum(quantity) OVER (PARTITION BY season) AS season_total
  FROM g
),
ts AS (
  SELECT w.product, w.season, min(h.season) AS top_season
  FROM w JOIN g h ON h.product = w.product AND h.season <= w.season AND h.quantity = w.top_q
  GROUP BY w.product, w.season
)
SELECT w.product, CAST(w.season AS INTEGER) AS season, CAST(w.quantity AS DOUBLE) AS quantity,
       CAST(CASE WHEN w.launch IS NOT NULL AND w.season >= w.launch THEN w.season - w.launch + 1 ELSE 0 END AS INTEGER) AS age,
       CAST(CASE WHEN w.season >= w.launch THEN w.top_q END AS DOUBLE) AS top_quantity,
       CAST(CASE WHEN w.season >= w.launch THEN ts.top_season END AS INTEGER) AS top_season,
       CAST(CASE WHEN w.season >= w.launch THEN w.quantity / w.top_q END AS DOUBLE) AS vs_top,
       CAST(CASE WHEN w.season >= w.launch THEN CASE WHEN w.quantity / w.top_q > 0.65 THEN 1 ELSE -1 END END AS INTEGER) AS vs_top_phase,
       CAST(CASE WHEN w.season >= w.launch THEN
              CASE WHEN w.quantity > 0 AND (w.prev_mean IS NULL OR w.quantity >= w.prev_mean) THEN 1 ELSE -1 END END AS INTEGER) AS phase,
       CAST(100.0 * w.quantity / nullif(w.season_total, 0) AS DOUBLE) AS vs_others
FROM w JOIN ts ON ts.product = w.product AND ts.season = w.season
