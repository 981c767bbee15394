-- Census farms per area seen in the sales, with the region of the area's latest dated order line.
WITH f AS (SELECT trim(area) AS area, sum(total_farms) AS total_farms FROM market_size GROUP BY trim(area)),
l AS (
  SELECT nullif(trim(sales_area), '') AS area, region,
         CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
              THEN CAST(try_strptime(order_date, '%d.%m.%Y') AS DATE) END AS day
  FROM order_lines WHERE region IS NOT NULL
),
r AS (
  SELECT area, region FROM (
    SELECT *, row_number() OVER (PARTITION BY area ORDER BY day IS NULL, day DESC, region) AS rn
    FROM l WHERE area IS NOT NULL) WHERE rn = 1
)
SELECT f.area, r.region, CAST(f.total_farms AS BIGINT) AS total_farms FROM f JOIN r ON r.area = f.area
