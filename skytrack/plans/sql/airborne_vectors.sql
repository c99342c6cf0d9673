-- Decoded vectors with a position that do not report being on the ground.
SELECT snapshot_id, position, on_ground FROM ({{decoded_vectors}})
WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT coalesce(on_ground, false)
