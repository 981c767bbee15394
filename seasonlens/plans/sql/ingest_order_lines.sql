-- Loadable order lines: customer, season and a valid date present; territory text trimmed.
SELECT customer_id, retailer_id, pos_id, product, product_group,
       CAST(try_strptime(order_date, '%d.%m.%Y') AS DATE) AS order_date, season, quantity, region,
       nullif(trim(sales_area), '') AS sales_area, nullif(trim(state), '') AS state
FROM order_lines
WHERE customer_id IS NOT NULL AND season IS NOT NULL
  AND regexp_full_match(order_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') AND try_strptime(order_date, '%d.%m.%Y') IS NOT NULL
