WITH active AS (
    SELECT customer_id, season, sum(quantity) AS quantity
    FROM order_lines
    WHERE product_group = 'Corn' AND quantity > 0 AND customer_id IS NOT NULL AND season IS NOT NULL
    GROUP BY ALL
),
won AS (SELECT customer_id, min(season) AS cohort FROM active GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_customers FROM won GROUP BY cohort),
cells AS (
    SELECT cohort, cohort_customers, unnest(range(cohort, (SELECT max(season) FROM active) + 1))::int AS season FROM sizes
),
bought AS (
    SELECT cohort, season, count(*) AS active_customers, sum(quantity) AS quantity FROM active JOIN won USING (customer_id) GROUP BY ALL
)
SELECT cohort, season, cohort_customers, coalesce(active_customers, 0) AS active_customers,
    coalesce(active_customers, 0) / cohort_customers AS retention, coalesce(quantity, 0.0) AS quantity
FROM cells LEFT JOIN bought USING (cohort, season)
