-- Per start date and address, the earliest flight of that date.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY first_seen::DATE, icao_hex ORDER BY first_seen) AS n
  FROM ({{merged_flights}})
)
SELECT first_seen::DATE AS date, icao_hex, first_seen, callsign, altitude_ft, speed_kts, heading_deg, lat, lon
FROM r WHERE n = 1
