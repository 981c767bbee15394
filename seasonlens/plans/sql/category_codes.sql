-- Codes of region, sales area, product and retailer values of the training seasons, in code-point order.
WITH q AS (
  SELECT * FROM order_lines
  WHERE product_group = 'Corn' AND quantity > 0 AND customer_id IS NOT NULL AND season IS NOT NULL
    AND season < (SELECT max(season) FROM order_lines WHERE product_group = 'Corn' AND quantity > 0 AND customer_id IS NOT NULL)
),
v AS (
  SELECT DISTINCT 'region' AS column_name, region AS value FROM q
  UNION SELECT DISTINCT 'sales_area', nullif(trim(sales_area), '') FROM q
  UNION SELECT DISTINCT 'product', product FROM q
  UNION SELECT DISTINCT 'retailer_id', retailer_id FROM q
)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "binary") - 1 AS INTEGER) AS code
FROM v WHERE value IS NOT NULL
