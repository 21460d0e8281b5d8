SELECT CAST(row_number() OVER (ORDER BY incident_id, received_at) AS INTEGER) AS rank,
       incident_id, dates, category, description, day_of_week, district, resolution, address,
       latitude_y, longitude_x, received_at
FROM feed ORDER BY incident_id, received_at LIMIT 5
