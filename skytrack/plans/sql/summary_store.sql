-- The summary store after writing every date as a draft and rewriting 2026-03-10 to 2026-03-14 with null text and busiest hour.
SELECT date, total_aircraft, unique_aircraft,
       CASE WHEN date BETWEEN DATE '2026-03-10' AND DATE '2026-03-14' THEN NULL ELSE busiest_hour END::INTEGER AS busiest_hour,
       anomaly_count,
       CASE WHEN date BETWEEN DATE '2026-03-10' AND DATE '2026-03-14' THEN NULL ELSE 'draft' END AS report_text
FROM ({{daily_figures}})
