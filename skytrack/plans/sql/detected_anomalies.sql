-- The seven row rules over every contact, one row per firing rule.
SELECT report_id, rule_no, anomaly_type, icao_hex, callsign, detected_at, altitude_ft, description FROM ({{rule_rows}})
