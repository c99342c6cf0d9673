-- Stored anomalies of the example date ranked by time then id.
SELECT anomaly_id, row_number() OVER (ORDER BY detected_at, anomaly_id)::INTEGER AS rank, icao_hex, callsign, anomaly_type,
       description, detected_at, altitude_ft
FROM anomaly_log WHERE detected_at::DATE = DATE '2026-02-25'
