SELECT incident_id, dates, category, description, day_of_week, district, resolution, address,
       latitude_y, longitude_x, received_at
FROM feed
