-- Historical streak features: longest run over lags 5..1 plus the target season, current run over lags 5..2, arrivals on lags 2..5.
WITH q AS (
  SELECT * FROM order_lines
  WHERE product_group = 'Corn' AND quantity > 0 AND customer_id IS NOT NULL AND season IS NOT NULL
),
b AS (SELECT min(season) AS lo, max(season) AS hi FROM q),
t AS (SELECT customer_id, season, count(*) AS n, sum(quantity) AS qty FROM q GROUP BY customer_id, season),
r AS (SELECT customer_id, season + 1 AS season FROM t WHERE season + 1 <= (SELECT hi FROM b)),
k AS (SELECT unnest(range(1, 7)) AS k),
l AS (
  SELECT r.customer_id, r.season, k.k,
         CASE WHEN r.season - k.k < (SELECT lo FROM b) THEN NULL ELSE coalesce(t.qty, 0) END AS q,
         CASE WHEN r.season - k.k < (SELECT lo FROM b) THEN NULL ELSE coalesce(t.n, 0) END AS n
  FROM r CROSS JOIN k LEFT JOIN t ON t.customer_id = r.customer_id AND t.season = r.season - k.k
),
w AS (
  SELECT customer_id, season,
         max(q) FILTER (WHERE k = 1) AS q1, max(q) FILTER (WHERE k = 2) AS q2, max(q) FILTER (WHERE k = 3) AS q3,
         max(q) FILTER (WHERE k = 4) AS q4, max(q) FILTER (WHERE k = 5) AS q5, max(q) FILTER (WHERE k = 6) AS q6,
         max(n) FILTER (WHERE k = 1) AS n1, max(n) FILTER (WHERE k = 2) AS n2, max(n) FILTER (WHERE k = 3) AS n3,
         max(n) FILTER (WHERE k = 4) AS n4, max(n) FILTER (WHERE k = 5) AS n5, max(n) FILTER (WHERE k = 6) AS n6
  FROM l GROUP BY customer_id, season
),
f AS (
  SELECT w.customer_id, w.season,
         concat(CASE WHEN q5 > 0 THEN '1' ELSE '0' END, CASE WHEN q4 > 0 THEN '1' ELSE '0' END,
                CASE WHEN q3 > 0 THEN '1' ELSE '0' END, CASE WHEN q2 > 0 THEN '1' ELSE '0' END,
                CASE WHEN q1 > 0 THEN '1' ELSE '0' END,
                CASE WHEN EXISTS (SELECT 1 FROM t x WHERE x.customer_id = w.customer_id AND x.season = w.season) THEN '1' ELSE '0' END) AS s0,
         concat(CASE WHEN q5 > 0 THEN '1' ELSE '0' END, CASE WHEN q4 > 0 THEN '1' ELSE '0' END,
                CASE WHEN q3 > 0 THEN '1' ELSE '0' END, CASE WHEN q2 > 0 THEN '1' ELSE '0' END) AS s2,
         concat(CASE WHEN q6 > 0 THEN '1' ELSE '0' END, CASE WHEN q5 > 0 THEN '1' ELSE '0' END,
                CASE WHEN q4 > 0 THEN '1' ELSE '0' END, CASE WHEN q3 > 0 THEN '1' ELSE '0' END,
                CASE WHEN q2 > 0 THEN '1' ELSE '0' END) AS s6
  FROM w
)
SELECT customer_id, CAST(season AS INTEGER) AS season,
       CAST(list_max(list_transform(string_split(s0, '0'), lambda x: length(x))) AS INTEGER) AS longest_streak,
       CAST(length(s2) - length(rtrim(s2, '1')) AS INTEGER) AS current_streak,
       CAST((length(s6) - length(replace(s6, '01', ''))) / 2 AS INTEGER) AS times_left
FROM f
