, judged AS (
  SELECT f.incident_id, f.received_at, f.raw AS dates, list_filter([
    CASE WHEN e.ts IS NULL THEN 'time' END,
    CASE WHEN e.day_of_week IS NULL OR e.day_of_week NOT IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')
           OR coalesce(e.day_of_week <> dayname(e.ts), FALSE) THEN 'weekday' END,
    CASE WHEN e.category IS NULL OR e.category <> upper(trim(e.category)) THEN 'category' END,
    CASE WHEN e.district IS NULL OR e.district <> upper(trim(e.district)) THEN 'district' END,
    CASE WHEN e.longitude_x IS NULL OR e.latitude_y IS NULL OR (e.longitude_x = 90 AND e.latitude_y = -120.5) THEN 'location' END
  ], lambda x: x IS NOT NULL) AS faults
  FROM (SELECT *, dates AS raw, row_number() OVER () AS n FROM incident_feed) f
  JOIN (SELECT *, row_number() OVER () AS n FROM timed) e USING (n)
)
SELECT incident_id, received_at, dates, faults FROM judged WHERE len(faults) > 0
