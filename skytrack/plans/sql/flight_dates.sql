-- Every date from the first stored flight to the last contact.
SELECT unnest(generate_series(
  least((SELECT min(first_seen) FROM flight_log), (SELECT min(scan_time) FROM contact_reports))::DATE,
  greatest((SELECT max(first_seen) FROM flight_log), (SELECT max(scan_time) FROM contact_reports))::DATE,
  INTERVAL 1 DAY))::DATE AS date
