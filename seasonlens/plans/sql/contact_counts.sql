-- Label occurrences per customer, season, territory and label, summed across channels.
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
)
SELECT customer_id, CAST(season AS INTEGER) AS season, region, sales_area, label, CAST(count(*) AS BIGINT) AS contacts
FROM o GROUP BY customer_id, season, region, sales_area, label
