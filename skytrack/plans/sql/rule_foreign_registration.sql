-- Contacts firing the foreign_registration rule, with the rule's facts.
SELECT report_id, icao_hex, callsign, anomaly_type, detected_at, altitude_ft, description, country
FROM ({{rule_rows}}) WHERE rule_no = 5
