SELECT CAST(position AS INTEGER) AS position, "column", data_type FROM (VALUES
  (1, 'incident_id', 'bigint'),
  (2, 'ts', 'timestamp_ntz'),
  (3, 'category', 'string'),
  (4, 'description', 'string'),
  (5, 'day_of_week', 'string'),
  (6, 'district', 'string'),
  (7, 'resolution', 'string'),
  (8, 'address', 'string'),
  (9, 'latitude', 'double'),
  (10, 'longitude', 'double'),
  (11, 'received_at', 'timestamp_ntz'),
  (12, 'year', 'int'),
  (13, 'month', 'int'),
  (14, 'day', 'int'),
  (15, 'hour', 'int'),
  (16, 'minute', 'int'),
  (17, 'day_name', 'string'),
  (18, 'year_month', 'string'),
  (19, 'severity', 'int')
) AS t(position, "column", data_type)
