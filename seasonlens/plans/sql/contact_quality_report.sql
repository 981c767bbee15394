-- Contact rows failing each defect check.
WITH g AS (SELECT *, count(*) AS n FROM contacts GROUP BY ALL),
x AS (
  SELECT n,
         NOT coalesce(regexp_full_match(contact_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') AND try_strptime(contact_date, '%d.%m.%Y') IS NOT NULL, false) AS bad_date,
         NOT coalesce(starts_with(party_id, 'NE'), false) AS retailer_party,
         [visit, phone, services, mail, events, sales_activities] AS ch
  FROM g
),
y AS (
  SELECT n, bad_date, retailer_party,
         list_filter(ch, lambda v: v IS NOT NULL AND trim(v) NOT IN ('? Keine ?', '--none--', 'none')) AS real,
         list_filter(ch, lambda v: v IS NOT NULL AND trim(v) IN ('? Keine ?', '--none--', 'none')) AS ph
  FROM x
)
SELECT * FROM (
  SELECT 'bad_date' AS "check", CAST(sum(CASE WHEN bad_date THEN n ELSE 0 END) AS BIGINT) AS rows FROM y
  UNION ALL SELECT 'retailer_party', CAST(sum(CASE WHEN retailer_party THEN n ELSE 0 END) AS BIGINT) FROM y
  UNION ALL SELECT 'no_label', CAST(sum(CASE WHEN len(real) = 0 THEN n ELSE 0 END) AS BIGINT) FROM y
  UNION ALL SELECT 'placeholder', CAST(sum(CASE WHEN len(ph) > 0 THEN n ELSE 0 END) AS BIGINT) FROM y
  UNION ALL SELECT 'multi_label', CAST(sum(CASE WHEN len(list_filter(real, lambda v: regexp_matches(v, '[,;]'))) > 0 THEN n ELSE 0 END) AS BIGINT) FROM y
  UNION ALL SELECT 'repeated_row', CAST(sum(n - 1) AS BIGINT) FROM y
)
