-- Distinct non-null callsigns per start date with first start and flight count.
SELECT first_seen::DATE AS date, callsign, min(first_seen) AS first_start, count(*)::BIGINT AS flights
FROM ({{merged_flights}})
WHERE callsign IS NOT NULL
GROUP BY ALL
