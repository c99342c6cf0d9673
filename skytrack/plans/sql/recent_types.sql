-- Distinct non-empty types among the 500 newest anomalies of the lookback, ranked by type.
WITH recent AS (
  SELECT * FROM ({{anomaly_rows}})
  WHERE detected_at BETWEEN TIMESTAMPTZ '2026-03-14 00:00:00+00' AND TIMESTAMPTZ '2026-03-28 12:00:00+00'
  ORDER BY detected_at DESC, icao_hex ASC NULLS FIRST, anomaly_type ASC NULLS FIRST, callsign ASC NULLS FIRST
  LIMIT 500
),
types AS (SELECT DISTINCT anomaly_type FROM recent WHERE anomaly_type <> '')
SELECT row_number() OVER (ORDER BY anomaly_type)::INTEGER AS rank, anomaly_type FROM types
