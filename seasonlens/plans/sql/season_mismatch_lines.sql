-- Order lines whose order date lies in another season than the supplied one.
WITH x AS (
  SELECT season, quantity, CAST(try_strptime(order_date, '%d.%m.%Y') AS DATE) AS day
  FROM order_lines
  WHERE season IS NOT NULL AND regexp_full_match(order_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
),
y AS (SELECT season, quantity, year(day) + CASE WHEN month(day) >= 9 THEN 1 ELSE 0 END AS date_season FROM x WHERE day IS NOT NULL)
SELECT CAST(season AS INTEGER) AS season, CAST(date_season AS INTEGER) AS date_season,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS DOUBLE) AS quantity
FROM y WHERE date_season <> season GROUP BY season, date_season
