-- Decoded vectors inside the four-decimal box around the station.
SELECT snapshot_id, position, lat, lon FROM ({{decoded_vectors}})
WHERE lat BETWEEN 40.427 AND 42.427 AND lon BETWEEN -82.7327 AND -80.0653
