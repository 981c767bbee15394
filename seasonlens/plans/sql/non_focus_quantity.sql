-- Quantity and lines bought outside the focus group over the six seasons before each target season.
WITH q AS (
  SELECT * FROM order_lines
  WHERE product_group = 'Corn' AND quantity > 0 AND customer_id IS NOT NULL AND season IS NOT NULL
),
b AS (SELECT min(season) AS lo, max(season) AS hi FROM q),
t AS (SELECT DISTINCT customer_id, season FROM q),
r AS (SELECT customer_id, season + 1 AS season FROM t WHERE season + 1 <= (SELECT hi FROM b)),
o AS (
  SELECT * FROM order_lines
  WHERE (product_group IS NULL OR product_group <> 'Corn') AND quantity > 0 AND customer_id IS NOT NULL AND season IS NOT NULL
)
SELECT r.customer_id, CAST(r.season AS INTEGER) AS season,
       CAST(coalesce(sum(o.quantity), 0) AS DOUBLE) AS non_focus_qty,
       CAST(count(o.quantity) AS BIGINT) AS non_focus_lines
FROM r LEFT JOIN o ON o.customer_id = r.customer_id AND o.season BETWEEN r.season - 6 AND r.season - 1
                   AND o.season >= (SELECT lo FROM b)
GROUP BY r.customer_id, r.season
