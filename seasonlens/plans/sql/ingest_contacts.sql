-- Dated contacts with season and party type; territory text trimmed.
WITH c AS (
  SELECT *, CASE WHEN regexp_full_match(contact_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                 THEN CAST(try_strptime(contact_date, '%d.%m.%Y') AS DATE) END AS day
  FROM contacts
)
SELECT party_id, CASE WHEN starts_with(party_id, 'NE') THEN 'customer' ELSE 'retailer' END AS party_type,
       day AS contact_date, CAST(year(day) + CASE WHEN month(day) >= 9 THEN 1 ELSE 0 END AS INTEGER) AS season,
       visit, phone, services, mail, events, sales_activities, others, region,
       nullif(trim(sales_area), '') AS sales_area, nullif(trim(state), '') AS state
FROM c WHERE day IS NOT NULL
