-- Receiver contacts with a position by 10-degree sector of their bearing from the station.
WITH d AS (
  SELECT icao_hex,
         2 * 3440.065 * asin(sqrt(least(
           pow(sin(radians(lat - 41.4270) / 2), 2)
           + cos(radians(41.4270)) * cos(radians(lat)) * pow(sin(radians(lon - (-81.3990)) / 2), 2), 1))) AS nm,
         fmod(degrees(atan2(sin(radians(lon - (-81.3990))) * cos(radians(lat)),
           cos(radians(41.4270)) * sin(radians(lat))
           - sin(radians(41.4270)) * cos(radians(lat)) * cos(radians(lon - (-81.3990))))) + 360, 360) AS bearing
  FROM ({{clean_contacts}}) WHERE lat IS NOT NULL AND lon IS NOT NULL
)
SELECT (floor(bearing / 10) * 10)::INTEGER AS sector_deg, count(*) AS contacts, count(DISTINCT icao_hex) AS aircraft,
       median(nm) AS median_nm, max(nm) AS max_nm, count(*) FILTER (WHERE nm > 60) AS beyond_radius
FROM d GROUP BY 1
