-- Dense customer x season panel of qualifying focus purchases.
WITH q AS (
  SELECT * FROM order_lines
  WHERE product_group = 'Corn' AND quantity > 0 AND customer_id IS NOT NULL AND season IS NOT NULL
),
b AS (SELECT min(season) AS lo, max(season) AS hi FROM q),
c AS (SELECT DISTINCT customer_id FROM q),
s AS (SELECT unnest(range((SELECT lo FROM b), (SELECT hi FROM b) + 1)) AS season),
t AS (
  SELECT customer_id, season, count(*) AS lines, sum(quantity) AS quantity,
         count(DISTINCT product) AS products, count(DISTINCT retailer_id) AS retailers
  FROM q GROUP BY customer_id, season
)
SELECT c.customer_id, CAST(s.season AS INTEGER) AS season,
       CAST(CASE WHEN t.lines > 0 THEN 1 ELSE 0 END AS INTEGER) AS active,
       CAST(coalesce(t.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(t.quantity, 0) AS DOUBLE) AS quantity,
       CAST(coalesce(t.products, 0) AS BIGINT) AS products,
       CAST(coalesce(t.retailers, 0) AS BIGINT) AS retailers
FROM c CROSS JOIN s LEFT JOIN t ON t.customer_id = c.customer_id AND t.season = s.season
