-- Territory of each customer's latest report line (dated lines first, then by season).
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
)
SELECT * FROM geo
