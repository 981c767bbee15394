-- Report status per customer and season from 2015 on, zero-quantity focus lines counting as activity.
WITH rl AS (
  SELECT customer_id, season, quantity, region,
         nullif(trim(sales_area), '') AS sales_area, nullif(trim(state), '') AS state,
         CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
              THEN CAST(try_strptime(order_date, '%d.%m.%Y') AS DATE) END AS day
  FROM order_lines
  WHERE product_group = 'Corn' AND quantity >= 0 AND customer_id IS NOT NULL AND season IS NOT NULL AND season >= 2014
),
geo AS (
  SELECT customer_id, region, sales_area, state FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY day IS NULL, day DESC, CASE WHEN day IS NULL THEN season END DESC,
               region IS NULL, region, sales_area IS NULL, sales_area, state IS NULL, state) AS rn
    FROM rl) WHERE rn = 1
),
t AS (SELECT customer_id, season, sum(quantity) AS qty FROM rl GROUP BY customer_id, season),
y AS (SELECT unnest(range(2015, (SELECT max(season) FROM rl) + 1)) AS season),
c AS (SELECT DISTINCT customer_id FROM rl),
g AS (
  SELECT c.customer_id, y.season, cur.qty AS q_now, prev.qty AS q_prev,
         EXISTS (SELECT 1 FROM t e WHERE e.customer_id = c.customer_id AND e.season BETWEEN 2014 AND y.season - 2) AS earlier
  FROM c CROSS JOIN y
  LEFT JOIN t cur ON cur.customer_id = c.customer_id AND cur.season = y.season
  LEFT JOIN t prev ON prev.customer_id = c.customer_id AND prev.season = y.season - 1
)
SELECT g.customer_id, CAST(g.season AS INTEGER) AS season,
       CASE WHEN q_now IS NULL THEN 'churn' WHEN q_prev IS NOT NULL THEN 'retained' WHEN earlier THEN 'regained' ELSE 'new' END AS status,
       CAST(coalesce(q_now, 0) AS DOUBLE) AS quantity, geo.region, geo.sales_area
FROM g LEFT JOIN geo ON geo.customer_id = g.customer_id
WHERE q_now IS NOT NULL OR q_prev IS NOT NULL
