-- Per date: the day's flights against the mean of the seven previous dates that had flights.
WITH f AS ({{merged_flights}}),
counts AS (SELECT first_seen::DATE AS d, count(*) AS n FROM f GROUP BY 1),
dates AS ({{flight_dates}}),
base AS (
  SELECT dates.date, avg(c.n) AS avg_daily, count(c.n) AS days_sampled
  FROM dates LEFT JOIN counts c ON c.d BETWEEN dates.date - 7 AND dates.date - 1
  GROUP BY dates.date
)
SELECT b.date, coalesce(t.n, 0)::BIGINT AS today_count, coalesce(b.avg_daily, 0.0) AS avg_daily, b.days_sampled::BIGINT AS days_sampled,
       CASE WHEN b.days_sampled > 0 THEN abs(coalesce(t.n, 0) - b.avg_daily) / b.avg_daily * 100 END AS pct,
       CASE WHEN b.days_sampled > 0 THEN CASE WHEN coalesce(t.n, 0) >= b.avg_daily THEN 'above' ELSE 'below' END END AS direction,
       b.days_sampled = 0 AS insufficient
FROM base b LEFT JOIN counts t ON t.d = b.date
