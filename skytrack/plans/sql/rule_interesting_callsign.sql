-- Contacts firing the interesting_callsign rule, with the rule's facts.
SELECT report_id, icao_hex, callsign, anomaly_type, detected_at, altitude_ft, description
FROM ({{rule_rows}}) WHERE rule_no = 7
