, versions AS (
  SELECT * FROM enriched QUALIFY row_number() OVER (PARTITION BY incident_id, received_at) = 1
)
SELECT incident_id, CAST(row_number() OVER w AS INTEGER) AS version, received_at AS valid_from,
       lead(received_at) OVER w AS valid_to,
       ts, category, description, day_of_week, district, resolution, address, latitude, longitude,
       year, month, day, hour, minute, day_name, year_month, severity
FROM versions WINDOW w AS (PARTITION BY incident_id ORDER BY received_at)
