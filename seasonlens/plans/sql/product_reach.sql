-- Lines and distinct customers, retailers and points of sale per product, group and season.
SELECT product, product_group, CAST(season AS INTEGER) AS season, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, CAST(count(DISTINCT retailer_id) AS BIGINT) AS retailers,
       CAST(count(DISTINCT pos_id) AS BIGINT) AS points_of_sale
FROM order_lines WHERE quantity > 0 AND customer_id IS NOT NULL AND season IS NOT NULL
GROUP BY product, product_group, season
