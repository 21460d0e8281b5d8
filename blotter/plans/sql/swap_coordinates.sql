SELECT incident_id, longitude_x AS latitude, latitude_y AS longitude FROM feed
