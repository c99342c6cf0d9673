-- Per date: flights started, distinct aircraft, busiest hour and anomalies detected that date.
WITH f AS ({{merged_flights}}),
a AS ({{anomaly_times}}),
dates AS (
  SELECT unnest(generate_series(
    least((SELECT min(first_seen) FROM flight_log), (SELECT min(scan_time) FROM contact_reports), (SELECT min(detected_at) FROM anomaly_log))::DATE,
    greatest((SELECT max(first_seen) FROM flight_log), (SELECT max(scan_time) FROM contact_reports), (SELECT max(detected_at) FROM anomaly_log))::DATE,
    INTERVAL 1 DAY))::DATE AS date
),
fig AS (SELECT first_seen::DATE AS date, count(*) AS total, count(DISTINCT icao_hex) AS uniq FROM f GROUP BY 1),
hours AS (SELECT first_seen::DATE AS date, hour(first_seen) AS h, count(*) AS n FROM f GROUP BY ALL),
busiest AS (SELECT date, arg_max(h, [n, -h]) AS h FROM hours GROUP BY date),
an AS (SELECT detected_at::DATE AS date, count(*) AS n FROM a GROUP BY 1)
SELECT d.date, coalesce(fig.total, 0)::BIGINT AS total_aircraft, coalesce(fig.uniq, 0)::BIGINT AS unique_aircraft,
       b.h::INTEGER AS busiest_hour, coalesce(an.n, 0)::BIGINT AS anomaly_count
FROM dates d LEFT JOIN fig USING (date) LEFT JOIN busiest b USING (date) LEFT JOIN an USING (date)
