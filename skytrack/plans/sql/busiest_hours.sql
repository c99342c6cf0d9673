-- Per date of the flight calendar, the hour with most starts (ties to the lower hour).
WITH f AS ({{merged_flights}}),
span AS (
  SELECT least((SELECT min(first_seen) FROM flight_log), (SELECT min(scan_time) FROM contact_reports))::DATE AS lo,
         greatest((SELECT max(first_seen) FROM flight_log), (SELECT max(scan_time) FROM contact_reports))::DATE AS hi
),
dates AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM span),
hours AS (SELECT first_seen::DATE AS date, hour(first_seen) AS h, count(*) AS n FROM f GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY n DESC, h) AS r FROM hours)
SELECT d.date, r.h::INTEGER AS busiest_hour, coalesce(r.n, 0)::BIGINT AS starts
FROM dates d LEFT JOIN ranked r ON r.date = d.date AND r.r = 1
