-- Order lines failing each defect check.
WITH g AS (SELECT *, count(*) AS n FROM order_lines GROUP BY ALL),
x AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                 THEN CAST(try_strptime(order_date, '%d.%m.%Y') AS DATE) END AS day
  FROM g
)
SELECT * FROM (
  SELECT 'null_customer' AS "check", CAST(coalesce(sum(n) FILTER (WHERE customer_id IS NULL), 0) AS BIGINT) AS rows FROM x
  UNION ALL SELECT 'null_season', CAST(coalesce(sum(n) FILTER (WHERE season IS NULL), 0) AS BIGINT) FROM x
  UNION ALL SELECT 'null_group', CAST(coalesce(sum(n) FILTER (WHERE product_group IS NULL), 0) AS BIGINT) FROM x
  UNION ALL SELECT 'bad_date', CAST(coalesce(sum(n) FILTER (WHERE day IS NULL), 0) AS BIGINT) FROM x
  UNION ALL SELECT 'date_outside_season', CAST(coalesce(sum(n) FILTER (WHERE day IS NOT NULL AND season IS NOT NULL
        AND (day < make_date(season - 1, 9, 1) OR day > make_date(season, 8, 31))), 0) AS BIGINT) FROM x
  UNION ALL SELECT 'zero_quantity', CAST(coalesce(sum(n) FILTER (WHERE quantity = 0), 0) AS BIGINT) FROM x
  UNION ALL SELECT 'negative_quantity', CAST(coalesce(sum(n) FILTER (WHERE quantity < 0), 0) AS BIGINT) FROM x
  UNION ALL SELECT 'blank_area', CAST(coalesce(sum(n) FILTER (WHERE sales_area IS NULL OR trim(sales_area) = ''), 0) AS BIGINT) FROM x
  UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM x
)
