-- Summed focus quantity and line count per customer, season and territory of the report lines.
WITH rl AS (
  SELECT customer_id, season, quantity, region,
         nullif(trim(sales_area), '') AS sales_area, nullif(trim(state), '') AS state,
         CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
              THEN CAST(try_strptime(order_date, '%d.%m.%Y') AS DATE) END AS day
  FROM order_lines
  WHERE product_group = 'Corn' AND quantity >= 0 AND customer_id IS NOT NULL AND season IS NOT NULL AND season >= 2014
)
SELECT customer_id, CAST(season AS INTEGER) AS season, region, sales_area, state,
       CAST(sum(quantity) AS DOUBLE) AS quantity, CAST(count(*) AS BIGINT) AS lines
FROM rl GROUP BY customer_id, season, region, sales_area, state
