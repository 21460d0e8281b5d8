SELECT 'incident_id' AS column, count(*) FILTER (WHERE incident_id IS NULL) AS nulls FROM feed
UNION ALL
SELECT 'dates' AS column, count(*) FILTER (WHERE dates IS NULL) AS nulls FROM feed
UNION ALL
SELECT 'category' AS column, count(*) FILTER (WHERE category IS NULL) AS nulls FROM feed
UNION ALL
SELECT 'description' AS column, count(*) FILTER (WHERE description IS NULL) AS nulls FROM feed
UNION ALL
SELECT 'day_of_week' AS column, count(*) FILTER (WHERE day_of_week IS NULL) AS nulls FROM feed
UNION ALL
SELECT 'district' AS column, count(*) FILTER (WHERE district IS NULL) AS nulls FROM feed
UNION ALL
SELECT 'resolution' AS column, count(*) FILTER (WHERE resolution IS NULL) AS nulls FROM feed
UNION ALL
SELECT 'address' AS column, count(*) FILTER (WHERE address IS NULL) AS nulls FROM feed
UNION ALL
SELECT 'latitude_y' AS column, count(*) FILTER (WHERE latitude_y IS NULL) AS nulls FROM feed
UNION ALL
SELECT 'longitude_x' AS column, count(*) FILTER (WHERE longitude_x IS NULL) AS nulls FROM feed
UNION ALL
SELECT 'received_at' AS column, count(*) FILTER (WHERE received_at IS NULL) AS nulls FROM feed
