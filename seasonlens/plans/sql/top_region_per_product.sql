-- Region on most focus lines per product, per season and over all seasons.
WITH q AS (
  SELECT product, season, nullif(trim(region), '') AS region FROM order_lines
  WHERE product_group = 'Corn' AND quantity > 0 AND customer_id IS NOT NULL AND season IS NOT NULL
),
c AS (SELECT product, season, region, count(*) AS n FROM q WHERE region IS NOT NULL GROUP BY product, season, region),
s AS (
  SELECT product, CAST(season AS VARCHAR) AS period, region, n,
         row_number() OVER (PARTITION BY product, season ORDER BY n DESC, region) AS rn FROM c
),
a AS (
  SELECT product, 'all' AS period, region, sum(n) AS n,
         row_number() OVER (PARTITION BY product ORDER BY sum(n) DESC, region) AS rn
  FROM c GROUP BY product, region
)
SELECT product, period, region AS top_region, CAST(n AS BIGINT) AS region_lines FROM s WHERE rn = 1
UNION ALL
SELECT product, period, region, CAST(n AS BIGINT) FROM a WHERE rn = 1
