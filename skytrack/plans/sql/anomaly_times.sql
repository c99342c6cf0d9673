-- Detection time of every anomaly: stored, raised by a row rule on a contact, or raised by a history rule at a tick.
SELECT detected_at FROM anomaly_log
UNION ALL SELECT c.scan_time FROM ({{fired_rules}}) r JOIN ({{clean_contacts}}) c USING (report_id)
UNION ALL SELECT tick FROM ({{history_alerts}})
