-- Per customer and season: report status, client flag, quantity, territory and the five campaign contact counts.
WITH rl AS (
  SELECT customer_id, season, quantity, region,
         nullif(trim(sales_area), '') AS sales_area, nullif(trim(state), '') AS state,
         CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
              THEN CAST(try_strptime(order_date, '%d.%m.%Y') AS DATE) END AS day
  FROM order_lines
  WHERE product_group = 'Corn' AND quantity >= 0 AND customer_id IS NOT NULL AND season IS NOT NULL AND season >= 2014
),
last AS (SELECT max(season) AS hi FROM rl),
geo AS (
  SELECT customer_id, region, sales_area FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY day IS NULL, day DESC, CASE WHEN day IS NULL THEN season END DESC,
               region IS NULL, region, sales_area IS NULL, sales_area, state IS NULL, state) AS rn
    FROM rl) WHERE rn = 1
),
t AS (SELECT customer_id, season, sum(quantity) AS qty FROM rl GROUP BY customer_id, season),
y AS (SELECT unnest(range(2015, (SELECT hi FROM last) + 1)) AS season),
g AS (
  SELECT c.customer_id, y.season, cur.qty AS q_now, prev.qty AS q_prev,
         EXISTS (SELECT 1 FROM t e WHERE e.customer_id = c.customer_id AND e.season BETWEEN 2014 AND y.season - 2) AS earlier
  FROM (SELECT DISTINCT customer_id FROM rl) c CROSS JOIN y
  LEFT JOIN t cur ON cur.customer_id = c.customer_id AND cur.season = y.season
  LEFT JOIN t prev ON prev.customer_id = c.customer_id AND prev.season = y.season - 1
),
st AS (
  SELECT customer_id, season,
         CASE WHEN q_now IS NULL THEN 'churn' WHEN q_prev IS NOT NULL THEN 'retained' WHEN earlier THEN 'regained' ELSE 'new' END AS status,
         coalesce(q_now, 0) AS quantity
  FROM g WHERE q_now IS NOT NULL OR q_prev IS NOT NULL
),
c0 AS (
  SELECT row_number() OVER () AS rid, *,
         CASE WHEN regexp_full_match(contact_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
              THEN CAST(try_strptime(contact_date, '%d.%m.%Y') AS DATE) END AS day
  FROM contacts WHERE starts_with(party_id, 'NE')
),
cc AS (
  SELECT rid, party_id AS customer_id, day, year(day) + CASE WHEN month(day) >= 9 THEN 1 ELSE 0 END AS season,
         region, nullif(trim(sales_area), '') AS sales_area, visit, phone, services, mail, events, sales_activities
  FROM c0 WHERE day IS NOT NULL
),
v AS (UNPIVOT cc ON visit, phone, services, mail, events, sales_activities INTO NAME channel VALUE value),
o AS (
  SELECT customer_id, season, channel,
         unnest(list_distinct(list_filter(
           list_transform(string_split_regex(value, '[,;]'),
                          lambda p: regexp_replace(trim(replace(replace(p, 'lll', 'll'), 'null', '')), ' +', '_', 'g')),
           lambda x: x <> '' AND x NOT IN ('?_Keine_?', '--none--', 'none')))) AS label
  FROM v
),
oc AS (
  SELECT customer_id, season,
         count(*) FILTER (WHERE label = 'Farm_Visit') AS farm_visit,
         count(*) FILTER (WHERE label = 'Guided_Planting') AS guided_planting,
         count(*) FILTER (WHERE label = 'Free_Seed_Allocation') AS free_seed_allocation,
         count(*) FILTER (WHERE label = 'Corn_Field_Day') AS corn_field_day,
         count(*) FILTER (WHERE label = 'Corn_silage_sampling') AS corn_silage_sampling
  FROM o WHERE season BETWEEN 2015 AND (SELECT hi FROM last) GROUP BY customer_id, season
),
cw AS (
  SELECT customer_id, season, region AS c_region, sales_area AS c_area FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, season
                                 ORDER BY day DESC, region IS NULL, region, sales_area IS NULL, sales_area) AS rn
    FROM cc) WHERE rn = 1
),
base AS (
  SELECT coalesce(st.customer_id, oc.customer_id) AS customer_id,
         CAST(coalesce(st.season, oc.season) AS INTEGER) AS season,
         coalesce(st.status, 'not_client') AS status,
         CAST(CASE WHEN coalesce(st.quantity, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS client,
         CAST(coalesce(st.quantity, 0) AS DOUBLE) AS quantity,
         CASE WHEN geo.customer_id IS NOT NULL THEN geo.region ELSE cw.c_region END AS region,
         CASE WHEN geo.customer_id IS NOT NULL THEN geo.sales_area ELSE cw.c_area END AS sales_area,
         CAST(coalesce(oc.farm_visit, 0) AS BIGINT) AS farm_visit,
         CAST(coalesce(oc.guided_planting, 0) AS BIGINT) AS guided_planting,
         CAST(coalesce(oc.free_seed_allocation, 0) AS BIGINT) AS free_seed_allocation,
         CAST(coalesce(oc.corn_field_day, 0) AS BIGINT) AS corn_field_day,
         CAST(coalesce(oc.corn_silage_sampling, 0) AS BIGINT) AS corn_silage_sampling
  FROM st FULL OUTER JOIN oc ON oc.customer_id = st.customer_id AND oc.season = st.season
  LEFT JOIN geo ON geo.customer_id = coalesce(st.customer_id, oc.customer_id)
  LEFT JOIN cw ON cw.customer_id = coalesce(st.customer_id, oc.customer_id) AND cw.season = coalesce(st.season, oc.season)
)
SELECT * FROM base
