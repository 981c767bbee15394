-- Last season's top product, retailer and order month by summed quantity.
WITH q AS (
  SELECT *,
         CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
              THEN CAST(try_strptime(order_date, '%d.%m.%Y') AS DATE) END AS day
  FROM order_lines
  WHERE product_group = 'Corn' AND quantity > 0 AND customer_id IS NOT NULL AND season IS NOT NULL
),
b AS (SELECT min(season) AS lo, max(season) AS hi FROM q),
r AS (SELECT DISTINCT customer_id, season + 1 AS season, season AS prev FROM q WHERE season + 1 <= (SELECT hi FROM b)),
p AS (
  SELECT customer_id, season, product, sum(quantity) AS qty,
         row_number() OVER (PARTITION BY customer_id, season ORDER BY sum(quantity) DESC, product DESC) AS rn
  FROM q GROUP BY customer_id, season, product
),
s AS (
  SELECT customer_id, season, retailer_id, sum(quantity) AS qty,
         row_number() OVER (PARTITION BY customer_id, season ORDER BY sum(quantity) DESC, retailer_id DESC) AS rn
  FROM q GROUP BY customer_id, season, retailer_id
),
m AS (
  SELECT customer_id, season, month(day) AS month, sum(quantity) AS qty,
         row_number() OVER (PARTITION BY customer_id, season ORDER BY sum(quantity) DESC, month(day) DESC) AS rn
  FROM q WHERE day IS NOT NULL GROUP BY customer_id, season, month(day)
)
SELECT r.customer_id, CAST(r.season AS INTEGER) AS season,
       p.product AS top_product, CAST(p.qty AS DOUBLE) AS top_product_qty,
       s.retailer_id AS top_retailer, CAST(s.qty AS DOUBLE) AS top_retailer_qty,
       CAST(m.month AS INTEGER) AS top_month, CAST(m.qty AS DOUBLE) AS top_month_qty
FROM r
LEFT JOIN p ON p.customer_id = r.customer_id AND p.season = r.prev AND p.rn = 1
LEFT JOIN s ON s.customer_id = r.customer_id AND s.season = r.prev AND s.rn = 1
LEFT JOIN m ON m.customer_id = r.customer_id AND m.season = r.prev AND m.rn = 1
