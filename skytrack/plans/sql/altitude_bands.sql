-- Flights per altitude band with exclusive upper edges; null altitudes left out.
WITH b AS (
  SELECT CASE WHEN altitude_ft < 1000 THEN 1 WHEN altitude_ft < 5000 THEN 2 WHEN altitude_ft < 10000 THEN 3
              WHEN altitude_ft < 18000 THEN 4 WHEN altitude_ft < 30000 THEN 5 WHEN altitude_ft < 45000 THEN 6 ELSE 7 END AS band_no
  FROM ({{merged_flights}}) WHERE altitude_ft IS NOT NULL
)
SELECT band_no::INTEGER AS band_no,
       ['0–1k', '1k–5k', '5k–10k', '10k–18k', '18k–30k', '30k–45k', '45k+'][band_no] AS band,
       count(*)::BIGINT AS flights
FROM b GROUP BY band_no
