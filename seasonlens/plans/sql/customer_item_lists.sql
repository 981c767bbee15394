-- Products bought last season with line counts and quantities, sorted by product.
WITH q AS (
  SELECT * FROM order_lines
  WHERE product_group = 'Corn' AND quantity > 0 AND customer_id IS NOT NULL AND season IS NOT NULL
),
i AS (SELECT customer_id, season, product, count(*) AS lines, sum(quantity) AS quantity FROM q GROUP BY customer_id, season, product)
SELECT customer_id, CAST(season + 1 AS INTEGER) AS season,
       list({'product': product, 'lines': CAST(lines AS BIGINT), 'quantity': CAST(quantity AS DOUBLE)} ORDER BY product COLLATE "binary") AS items
FROM i WHERE season + 1 <= (SELECT max(season) FROM q)
GROUP BY customer_id, season
