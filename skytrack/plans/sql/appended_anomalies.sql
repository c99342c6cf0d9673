-- The anomaly log after appending: stored rows, then row-rule and history-rule rows with their origin.
SELECT 'stored' AS origin, icao_hex, callsign, anomaly_type, description, detected_at, altitude_ft, scan_time FROM anomaly_log
UNION ALL
SELECT 'row', upper(icao_hex), callsign, anomaly_type, description, detected_at, altitude_ft, detected_at FROM ({{rule_rows}})
UNION ALL
SELECT 'history', icao_hex, callsign, anomaly_type, description, detected_at, altitude_ft, detected_at FROM ({{history_rows}})
