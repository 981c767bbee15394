-- Seasons of the order lines with their distance from the latest season.
WITH k AS (SELECT season FROM order_lines WHERE customer_id IS NOT NULL AND season IS NOT NULL)
SELECT CAST(season AS INTEGER) AS season, CAST((SELECT max(season) FROM k) - season AS INTEGER) AS "offset",
       CAST(count(*) AS BIGINT) AS lines
FROM k GROUP BY season
