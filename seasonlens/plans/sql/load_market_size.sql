-- Total farms per trimmed census area.
SELECT trim(area) AS area, CAST(sum(total_farms) AS BIGINT) AS total_farms FROM market_size GROUP BY trim(area)
