-- First focus order and first contact of each customer and season, and whether the contact came on or after the order.
WITH c AS (
  SELECT row_number() OVER () AS rid, *,
         CASE WHEN regexp_full_match(contact_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
              THEN CAST(try_strptime(contact_date, '%d.%m.%Y') AS DATE) END AS day
  FROM contacts WHERE starts_with(party_id, 'NE')
),
cc AS (
  SELECT rid, party_id AS customer_id, day, year(day) + CASE WHEN month(day) >= 9 THEN 1 ELSE 0 END AS season,
         region, nullif(trim(sales_area), '') AS sales_area, visit, phone, services, mail, events, sales_activities
  FROM c WHERE day IS NOT NULL
),
v AS (
  UNPIVOT cc ON visit, phone, services, mail, events, sales_activities INTO NAME channel VALUE value
),
o AS (
  SELECT rid, customer_id, day, season, region, sales_area, channel,
         unnest(list_distinct(list_filter(
           list_transform(string_split_regex(value, '[,;]'),
                          lambda p: regexp_replace(trim(replace(replace(p, 'lll', 'll'), 'null', '')), ' +', '_', 'g')),
           lambda x: x <> '' AND x NOT IN ('?_Keine_?', '--none--', 'none')))) AS label
  FROM v
),
q AS (
  SELECT customer_id, season, min(CAST(try_strptime(order_date, '%d.%m.%Y') AS DATE)) AS first_order
  FROM order_lines
  WHERE product_group = 'Corn' AND quantity > 0 AND customer_id IS NOT NULL AND season IS NOT NULL
    AND regexp_full_match(order_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') AND try_strptime(order_date, '%d.%m.%Y') IS NOT NULL
  GROUP BY customer_id, season
),
f AS (SELECT customer_id, season, min(day) AS first_contact FROM cc GROUP BY customer_id, season)
SELECT q.customer_id, CAST(q.season AS INTEGER) AS season, q.first_order, f.first_contact,
       CAST(CASE WHEN f.first_contact IS NULL THEN NULL WHEN f.first_contact >= q.first_order THEN 1 ELSE 0 END AS INTEGER) AS contact_after_order
FROM q LEFT JOIN f ON f.customer_id = q.customer_id AND f.season = q.season
