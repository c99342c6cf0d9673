-- Page 3 (rows 51-75) of the recent anomalies stably sorted by altitude descending, null as 0.
WITH r AS ({{recent_rows}}),
sorted AS (SELECT rank, altitude_ft, row_number() OVER (ORDER BY coalesce(altitude_ft, 0) DESC, rank) AS pos FROM r),
total AS (SELECT count(*) AS n FROM r)
SELECT pos::INTEGER AS pos, rank, altitude_ft, 51 AS from_row, least(75, n)::INTEGER AS to_row, n::BIGINT AS total,
       greatest(1, ceil(n / 25.0))::INTEGER AS pages
FROM sorted, total WHERE pos BETWEEN 51 AND 75
