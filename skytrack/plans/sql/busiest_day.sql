-- The all-time date with most flight starts, ties to the earliest.
WITH c AS (SELECT first_seen::DATE AS d, count(*) AS n FROM ({{merged_flights}}) GROUP BY 1)
SELECT (SELECT d FROM c ORDER BY n DESC, d LIMIT 1) AS busiest_date,
       coalesce((SELECT max(n) FROM c), 0)::BIGINT AS busiest_count
