-- Feed vectors kept by the geofence with their great-circle distance from the station.
SELECT snapshot_id, position::INTEGER AS position, session_id, lat, lon,
       2 * 3440.065 * asin(sqrt(least(
         pow(sin(radians(lat - 41.4270) / 2), 2)
         + cos(radians(41.4270)) * cos(radians(lat)) * pow(sin(radians(lon - (-81.3990)) / 2), 2), 1))) AS distance_nm
FROM ({{feed_contacts}})
