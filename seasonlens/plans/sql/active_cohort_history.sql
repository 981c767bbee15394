-- Every order line of the customers with any line in the latest season.
WITH y AS (SELECT max(season) AS s FROM order_lines WHERE customer_id IS NOT NULL)
SELECT * FROM order_lines
WHERE customer_id IN (SELECT customer_id FROM order_lines WHERE customer_id IS NOT NULL AND season = (SELECT s FROM y))
