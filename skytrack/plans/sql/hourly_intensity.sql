-- Hourly flight starts scaled to [0, 1] by the span of the 24 counts (a zero span counts as one).
WITH h AS ({{flights_per_hour}})
SELECT hour, flights,
       (flights - min(flights) OVER ()) / CASE WHEN max(flights) OVER () = min(flights) OVER () THEN 1
                                               ELSE max(flights) OVER () - min(flights) OVER () END::DOUBLE AS intensity
FROM h
