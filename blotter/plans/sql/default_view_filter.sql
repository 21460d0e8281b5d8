SELECT incident_id, ts, category, description, day_of_week, district, resolution, address,
       latitude, longitude, received_at, year, month, day, hour, minute, day_name, year_month, severity
FROM default_view
