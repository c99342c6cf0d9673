-- Per tick, callsigns that started within the HH:MM band around the tick on at least three earlier dates of the past week.
WITH f AS ({{merged_flights}}),
ticks AS (SELECT scan_time AS tick FROM scan_log WHERE scan_time >= (SELECT min(scan_time)::DATE FROM contact_reports)),
hits AS (
  SELECT t.tick, f.callsign, f.first_seen::DATE AS d
  FROM ticks t JOIN f
    ON f.callsign IS NOT NULL
   AND f.first_seen >= t.tick - INTERVAL 7 DAY AND f.first_seen <= t.tick
   AND f.first_seen::DATE <> t.tick::DATE
   AND strftime(f.first_seen, '%H:%M') BETWEEN strftime(t.tick - INTERVAL 30 MINUTE, '%H:%M')
                                            AND strftime(t.tick + INTERVAL 30 MINUTE, '%H:%M')
)
SELECT tick, callsign, count(DISTINCT d)::BIGINT AS days FROM hits GROUP BY ALL HAVING count(DISTINCT d) >= 3
