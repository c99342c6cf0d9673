-- Contacts firing the low_and_fast rule, with the rule's facts.
SELECT report_id, icao_hex, callsign, anomaly_type, detected_at, altitude_ft, description, speed_kts
FROM ({{rule_rows}}) WHERE rule_no = 2
