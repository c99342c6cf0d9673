-- Stored anomalies whose text contains 'rch' in any case and whose type is interesting_callsign.
SELECT anomaly_id, anomaly_type, callsign
FROM anomaly_log
WHERE contains(lower(coalesce(icao_hex, '') || coalesce(callsign, '') || coalesce(anomaly_type, '') || coalesce(description, '')), 'rch')
  AND anomaly_type = 'interesting_callsign'
