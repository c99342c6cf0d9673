-- All-time flight starts per UTC hour, zero-filled to 24 rows.
WITH c AS (SELECT hour(first_seen) AS h, count(*) AS n FROM ({{merged_flights}}) GROUP BY 1)
SELECT g.h::INTEGER AS hour, lpad(g.h::VARCHAR, 2, '0') || ':00' AS label, coalesce(c.n, 0)::BIGINT AS flights
FROM range(24) g(h) LEFT JOIN c ON c.h = g.h
