-- Last season's region and trimmed sales area on most focus lines, ties to the smallest text.
WITH q AS (
  SELECT *,
         CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
              THEN CAST(try_strptime(order_date, '%d.%m.%Y') AS DATE) END AS day
  FROM order_lines
  WHERE product_group = 'Corn' AND quantity > 0 AND customer_id IS NOT NULL AND season IS NOT NULL
),
b AS (SELECT min(season) AS lo, max(season) AS hi FROM q),
r AS (SELECT DISTINCT customer_id, season + 1 AS season, season AS prev FROM q WHERE season + 1 <= (SELECT hi FROM b)),
g AS (
  SELECT customer_id, season, region, count(*) AS n,
         row_number() OVER (PARTITION BY customer_id, season ORDER BY count(*) DESC, region) AS rn
  FROM q WHERE region IS NOT NULL GROUP BY customer_id, season, region
),
a AS (
  SELECT customer_id, season, trim(sales_area) AS area, count(*) AS n,
         row_number() OVER (PARTITION BY customer_id, season ORDER BY count(*) DESC, trim(sales_area)) AS rn
  FROM q WHERE sales_area IS NOT NULL AND trim(sales_area) <> '' GROUP BY customer_id, season, trim(sales_area)
)
SELECT r.customer_id, CAST(r.season AS INTEGER) AS season, g.region AS home_region, a.area AS home_area
FROM r
LEFT JOIN g ON g.customer_id = r.customer_id AND g.season = r.prev AND g.rn = 1
LEFT JOIN a ON a.customer_id = r.customer_id AND a.season = r.prev AND a.rn = 1
