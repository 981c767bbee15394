-- Per season, the region that is top region for the most focus products.
WITH q AS (
  SELECT product, season, nullif(trim(region), '') AS region FROM order_lines
  WHERE product_group = 'Corn' AND quantity > 0 AND customer_id IS NOT NULL AND season IS NOT NULL
),
c AS (SELECT product, season, region, count(*) AS n FROM q WHERE region IS NOT NULL GROUP BY product, season, region),
t AS (
  SELECT product, season, region FROM (
    SELECT *, row_number() OVER (PARTITION BY product, season ORDER BY n DESC, region) AS rn FROM c) WHERE rn = 1
),
r AS (
  SELECT season, region, count(*) AS products,
         row_number() OVER (PARTITION BY season ORDER BY count(*) DESC, region) AS rn
  FROM t GROUP BY season, region
)
SELECT CAST(season AS INTEGER) AS season, region AS leading_region, CAST(products AS BIGINT) AS products FROM r WHERE rn = 1
