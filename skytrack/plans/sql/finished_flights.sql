-- Flights from contacts alone whose end plus the two-hour gap lies behind a 30-minute watermark on the latest contact.
WITH f AS ({{sessionized_flights}})
SELECT * FROM f
WHERE last_seen + INTERVAL 2 HOUR < (SELECT max(scan_time) FROM contact_reports) - INTERVAL 30 MINUTE
