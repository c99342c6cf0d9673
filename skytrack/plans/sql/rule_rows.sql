-- Every row-rule firing of every contact with the library's description text, plus speed and country.
WITH c AS ({{clean_contacts}}),
ranges AS (
  SELECT priority, range_id, aircraft_class, country, ('0x' || low_hex)::BIGINT AS lo, ('0x' || high_hex)::BIGINT AS hi FROM address_ranges
),
parsed AS (
  SELECT c.*, CASE WHEN regexp_full_match(icao_hex, '[0-9A-Fa-f]{1,6}') THEN ('0x' || icao_hex)::BIGINT END AS v FROM c
),
classed AS (
  SELECT p.*,
         coalesce((SELECT arg_min(r.aircraft_class, [r.priority, r.range_id]) FROM ranges r WHERE p.v BETWEEN r.lo AND r.hi), 'unknown') AS cls,
         coalesce((SELECT arg_min(r.country, [r.priority, r.range_id]) FROM ranges r WHERE p.v BETWEEN r.lo AND r.hi), 'Unknown') AS country,
         coalesce(callsign <> '' AND EXISTS (SELECT 1 FROM watch_prefixes w WHERE starts_with(upper(p.callsign), upper(w.prefix))), false) AS watched,
         CASE WHEN callsign IS NULL OR callsign = '' THEN 'none' ELSE callsign END AS cs_or_none,
         CASE WHEN altitude_ft IS NULL OR altitude_ft = 0 THEN 'unknown' ELSE altitude_ft::VARCHAR END AS alt_or_unknown
  FROM parsed p
),
fired AS (
  SELECT *, 1 AS rule_no, 'very_high_altitude' AS anomaly_type,
         'Altitude ' || altitude_ft::VARCHAR || ' ft is above the 45000 ft ceiling (callsign ' || cs_or_none || ')' AS description
  FROM classed WHERE altitude_ft > 45000
  UNION ALL
  SELECT *, 2, 'low_and_fast', 'Low and fast: ' || altitude_ft::VARCHAR || ' ft at ' || speed_kts::VARCHAR || ' kts'
  FROM classed WHERE altitude_ft <> 0 AND altitude_ft < 3000 AND speed_kts > 200
  UNION ALL
  SELECT *, 3, 'no_callsign_high', 'Address ' || icao_hex || ' sends no callsign at ' || altitude_ft::VARCHAR || ' ft'
  FROM classed WHERE coalesce(callsign, '') = '' AND altitude_ft > 20000
  UNION ALL
  SELECT *, 4, 'military_hex', 'Military address ' || icao_hex || ' (callsign ' || cs_or_none || ')'
  FROM classed WHERE cls = 'military'
  UNION ALL
  SELECT *, 5, 'foreign_registration',
         'Address ' || icao_hex || ' is registered in ' || country || ' (callsign ' || cs_or_none || ', altitude ' || alt_or_unknown || ')'
  FROM classed WHERE cls = 'foreign'
  UNION ALL
  SELECT *, 6, 'unknown_hex', 'Address ' || icao_hex || ' lies in no known address block'
  FROM classed WHERE cls = 'unknown'
  UNION ALL
  SELECT *, 7, 'interesting_callsign', 'Watched callsign ' || callsign || ' from ' || icao_hex || ' at ' || alt_or_unknown || ' ft'
  FROM classed WHERE watched
)
SELECT report_id, rule_no::INTEGER AS rule_no, anomaly_type, icao_hex, callsign, scan_time AS detected_at, altitude_ft, description,
       speed_kts, country
FROM fired
