-- Mean and latest day within last season (from 1 September) on which focus orders were placed.
WITH q AS (
  SELECT *,
         CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
              THEN CAST(try_strptime(order_date, '%d.%m.%Y') AS DATE) END AS day
  FROM order_lines
  WHERE product_group = 'Corn' AND quantity > 0 AND customer_id IS NOT NULL AND season IS NOT NULL
),
b AS (SELECT min(season) AS lo, max(season) AS hi FROM q),
r AS (SELECT DISTINCT customer_id, season + 1 AS season, season AS prev FROM q WHERE season + 1 <= (SELECT hi FROM b)),
d AS (
  SELECT customer_id, season, avg(day - make_date(season - 1, 9, 1)) AS mean_day, max(day - make_date(season - 1, 9, 1)) AS max_day
  FROM q GROUP BY customer_id, season
)
SELECT r.customer_id, CAST(r.season AS INTEGER) AS season, CAST(d.mean_day AS DOUBLE) AS mean_day, CAST(d.max_day AS INTEGER) AS max_day
FROM r LEFT JOIN d ON d.customer_id = r.customer_id AND d.season = r.prev
