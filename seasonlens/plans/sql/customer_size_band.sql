-- Size band by last season's quantity against quartiles pooled over all training rows.
WITH q AS (
  SELECT *,
         CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
              THEN CAST(try_strptime(order_date, '%d.%m.%Y') AS DATE) END AS day
  FROM order_lines
  WHERE product_group = 'Corn' AND quantity > 0 AND customer_id IS NOT NULL AND season IS NOT NULL
),
b AS (SELECT min(season) AS lo, max(season) AS hi FROM q),
r AS (SELECT DISTINCT customer_id, season + 1 AS season, season AS prev FROM q WHERE season + 1 <= (SELECT hi FROM b)),
t AS (SELECT customer_id, season + 1 AS season, sum(quantity) AS q1 FROM q GROUP BY customer_id, season HAVING season + 1 <= (SELECT hi FROM b)),
p AS (SELECT quantile_cont(q1, 0.25) AS p25, quantile_cont(q1, 0.75) AS p75 FROM t)
SELECT t.customer_id, CAST(t.season AS INTEGER) AS season, CAST(t.q1 AS DOUBLE) AS quantity_lag1,
       CAST(CASE WHEN t.q1 < p.p25 THEN 0 WHEN t.q1 > p.p75 THEN 3 ELSE 1 END AS INTEGER) AS size_band
FROM t CROSS JOIN p
