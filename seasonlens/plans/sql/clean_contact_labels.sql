-- Every distinct raw channel value with its row count and its cleaned label lists.
WITH v AS (
  UNPIVOT (SELECT visit, phone, services, mail, events, sales_activities FROM contacts)
  ON visit, phone, services, mail, events, sales_activities INTO NAME channel VALUE raw_value
)
SELECT channel, raw_value, CAST(count(*) AS BIGINT) AS rows,
       list_filter(
         list_transform(string_split_regex(raw_value, '[,;]'),
                        lambda p: regexp_replace(trim(replace(replace(p, 'lll', 'll'), 'null', '')), ' +', '_', 'g')),
         lambda x: x <> '' AND x NOT IN ('?_Keine_?', '--none--', 'none')) AS labels,
       string_split(replace(replace(replace(replace(raw_value, ',', '; '), 'lll', 'll'), 'null', ''), ' ', '_'), ';_') AS labels_literal
FROM v GROUP BY channel, raw_value
