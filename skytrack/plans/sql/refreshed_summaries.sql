-- Daily summaries once every contact has streamed in.
SELECT date, total_aircraft, unique_aircraft, busiest_hour, anomaly_count FROM ({{daily_figures}})
