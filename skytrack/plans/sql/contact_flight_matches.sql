-- For each contact, the start of the flight whose span holds it, and whether the contact opened it.
WITH f AS ({{merged_flights}}),
c AS ({{clean_contacts}}),
m AS (
  SELECT c.report_id, c.icao_hex, c.scan_time, f.first_seen AS flight_first_seen, f.is_new
  FROM c JOIN f ON f.icao_hex = c.icao_hex AND c.scan_time BETWEEN f.first_seen AND f.last_seen
)
SELECT report_id, icao_hex, flight_first_seen,
       is_new AND scan_time = flight_first_seen
         AND report_id = min(report_id) OVER (PARTITION BY icao_hex, flight_first_seen, scan_time) AS opens
FROM m
