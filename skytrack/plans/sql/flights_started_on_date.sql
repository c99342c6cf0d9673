-- Flights that started on the example date, ranked by start then address.
SELECT row_number() OVER (ORDER BY first_seen, icao_hex)::INTEGER AS rank, icao_hex, first_seen, last_seen, callsign,
       altitude_ft, speed_kts, heading_deg, lat, lon
FROM ({{merged_flights}}) WHERE first_seen::DATE = DATE '2026-03-14'
