-- Per season, groups of identical order lines with two or more copies and their surplus.
WITH g AS (SELECT *, count(*) AS n FROM order_lines GROUP BY ALL)
SELECT CAST(season AS INTEGER) AS season, CAST(count(*) AS BIGINT) AS groups, CAST(sum(n - 1) AS BIGINT) AS surplus_rows,
       CAST(sum((n - 1) * quantity) AS DOUBLE) AS surplus_quantity
FROM g WHERE n > 1 GROUP BY season
