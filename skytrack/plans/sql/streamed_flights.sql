-- Flights after streaming every contact: the merged flights without the is_new flag and start copy.
SELECT icao_hex, first_seen, last_seen, session_id, callsign, altitude_ft, speed_kts, heading_deg, lat, lon
FROM ({{merged_flights}})
