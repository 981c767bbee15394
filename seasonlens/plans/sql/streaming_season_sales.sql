-- Final per-customer season totals of qualifying focus purchases.
SELECT customer_id, season, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS DOUBLE) AS quantity
FROM order_lines
WHERE product_group = 'Corn' AND quantity > 0 AND customer_id IS NOT NULL AND season IS NOT NULL
GROUP BY customer_id, season
