SELECT incident_id, latitude, longitude, CAST(1 AS INTEGER) AS weight
FROM default_view WHERE latitude IS NOT NULL AND longitude IS NOT NULL
