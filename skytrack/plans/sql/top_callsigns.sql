-- The 25 callsigns with most flights, ties by callsign.
WITH c AS (
  SELECT callsign, count(*) AS appearances, min(scan_time) AS first_seen, max(scan_time) AS last_seen, avg(altitude_ft) AS avg_altitude
  FROM ({{merged_flights}}) WHERE callsign IS NOT NULL AND callsign <> '' GROUP BY callsign
)
SELECT row_number() OVER (ORDER BY appearances DESC, callsign)::INTEGER AS rank, callsign, appearances::BIGINT AS appearances,
       first_seen, last_seen, avg_altitude
FROM c ORDER BY appearances DESC, callsign LIMIT 25
