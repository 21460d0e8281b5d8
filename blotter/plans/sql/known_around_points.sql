, versions AS (
  SELECT *, lead(received_at) OVER (PARTITION BY incident_id ORDER BY received_at) AS valid_to
  FROM (SELECT * FROM enriched QUALIFY row_number() OVER (PARTITION BY incident_id, received_at) = 1)
), near AS (
  SELECT p.point_id, i.resolution, i.severity, i.ts
  FROM entered_points p JOIN versions i
    ON i.latitude BETWEEN p.latitude - 0.002 AND p.latitude + 0.002
   AND i.received_at <= p.entered_at AND (i.valid_to IS NULL OR p.entered_at < i.valid_to)
  WHERE p.latitude BETWEEN -90 AND 90 AND i.latitude BETWEEN -90 AND 90
    AND p.longitude BETWEEN -180 AND 180 AND i.longitude BETWEEN -180 AND 180
    AND 2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(i.latitude - p.latitude) / 2), 2)
      + cos(radians(p.latitude)) * cos(radians(i.latitude)) * pow(sin(radians(i.longitude - p.longitude) / 2), 2)))) <= 200
)
SELECT p.point_id, count(n.point_id) AS known, count(*) FILTER (n.resolution = 'NONE') AS unresolved,
       coalesce(avg(n.severity), 0.0) AS avg_severity, max(n.ts) AS last_ts
FROM entered_points p LEFT JOIN near n USING (point_id) GROUP BY p.point_id
