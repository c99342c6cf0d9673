-- Per tick, regular callsigns with no flight started earlier on the tick's date.
WITH f AS ({{merged_flights}}),
r AS ({{regular_callsigns}})
SELECT r.tick, r.callsign, 'N/A' AS icao_hex, 'missing_regular' AS anomaly_type
FROM r
WHERE NOT EXISTS (
  SELECT 1 FROM f WHERE f.callsign = r.callsign AND f.first_seen::DATE = r.tick::DATE AND f.first_seen <= r.tick
)
