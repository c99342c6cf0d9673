-- Address, callsign, type and time of every anomaly: stored, from the row rules, and from the history rules.
SELECT icao_hex, callsign, anomaly_type, detected_at FROM anomaly_log
UNION ALL
SELECT c.icao_hex, c.callsign, r.anomaly_type, c.scan_time FROM ({{fired_rules}}) r JOIN ({{clean_contacts}}) c USING (report_id)
UNION ALL
SELECT icao_hex, callsign, anomaly_type, tick FROM ({{history_alerts}})
