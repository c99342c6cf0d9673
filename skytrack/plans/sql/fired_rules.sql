-- Which of the seven row rules fire for each contact, by rule number and type.
WITH c AS ({{clean_contacts}}),
ranges AS (
  SELECT priority, range_id, aircraft_class, ('0x' || low_hex)::BIGINT AS lo, ('0x' || high_hex)::BIGINT AS hi FROM address_ranges
),
parsed AS (
  SELECT c.*, CASE WHEN regexp_full_match(icao_hex, '[0-9A-Fa-f]{1,6}') THEN ('0x' || icao_hex)::BIGINT END AS v FROM c
),
classed AS (
  SELECT p.*, coalesce((SELECT arg_min(r.aircraft_class, [r.priority, r.range_id]) FROM ranges r WHERE p.v BETWEEN r.lo AND r.hi), 'unknown') AS cls,
         coalesce(callsign <> '' AND EXISTS (SELECT 1 FROM watch_prefixes w WHERE starts_with(upper(p.callsign), upper(w.prefix))), false) AS watched
  FROM parsed p
)
SELECT report_id, 1 AS rule_no, 'very_high_altitude' AS anomaly_type FROM classed WHERE altitude_ft > 45000
UNION ALL SELECT report_id, 2, 'low_and_fast' FROM classed WHERE altitude_ft <> 0 AND altitude_ft < 3000 AND speed_kts > 200
UNION ALL SELECT report_id, 3, 'no_callsign_high' FROM classed WHERE coalesce(callsign, '') = '' AND altitude_ft > 20000
UNION ALL SELECT report_id, 4, 'military_hex' FROM classed WHERE cls = 'military'
UNION ALL SELECT report_id, 5, 'foreign_registration' FROM classed WHERE cls = 'foreign'
UNION ALL SELECT report_id, 6, 'unknown_hex' FROM classed WHERE cls = 'unknown'
UNION ALL SELECT report_id, 7, 'interesting_callsign' FROM classed WHERE watched
