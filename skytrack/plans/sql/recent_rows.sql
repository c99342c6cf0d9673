-- The 500 newest anomalies of the lookback ending 2026-03-28 12:00 UTC, with descriptions, ranked.
WITH alerts AS ({{history_rows}}),
rows AS (
  SELECT icao_hex, callsign, anomaly_type, description, detected_at, altitude_ft FROM anomaly_log
  UNION ALL SELECT icao_hex, callsign, anomaly_type, description, detected_at, altitude_ft FROM ({{rule_rows}})
  UNION ALL SELECT * FROM alerts
),
recent AS (
  SELECT * FROM rows
  WHERE detected_at BETWEEN TIMESTAMPTZ '2026-03-14 00:00:00+00' AND TIMESTAMPTZ '2026-03-28 12:00:00+00'
  ORDER BY detected_at DESC, icao_hex ASC NULLS FIRST, anomaly_type ASC NULLS FIRST, callsign ASC NULLS FIRST, description ASC NULLS FIRST
  LIMIT 500
)
SELECT row_number() OVER (ORDER BY detected_at DESC, icao_hex ASC NULLS FIRST, anomaly_type ASC NULLS FIRST, callsign ASC NULLS FIRST,
                          description ASC NULLS FIRST)::INTEGER AS rank,
       icao_hex, callsign, anomaly_type, description, detected_at, altitude_ft
FROM recent
