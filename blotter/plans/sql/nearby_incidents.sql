, current AS (
  SELECT * FROM enriched QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY received_at DESC) = 1
), near AS (
  SELECT p.point_id, i.category, i.severity
  FROM entered_points p JOIN current i
    ON i.latitude BETWEEN p.latitude - 0.002 AND p.latitude + 0.002
  WHERE p.latitude BETWEEN -90 AND 90 AND i.latitude BETWEEN -90 AND 90
    AND p.longitude BETWEEN -180 AND 180 AND i.longitude BETWEEN -180 AND 180
    AND 2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(i.latitude - p.latitude) / 2), 2)
      + cos(radians(p.latitude)) * cos(radians(i.latitude)) * pow(sin(radians(i.longitude - p.longitude) / 2), 2)))) <= 200
), top AS (
  SELECT point_id, category FROM near WHERE category IS NOT NULL GROUP BY point_id, category
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY count(*) DESC, category) = 1
), totals AS (SELECT point_id, count(*) AS n, avg(severity) AS mean FROM near GROUP BY point_id)
SELECT p.point_id, coalesce(n, 0) AS incidents, coalesce(mean, 0.0) AS avg_severity, coalesce(t.category, 'N/A') AS top_category
FROM entered_points p LEFT JOIN totals USING (point_id) LEFT JOIN top t USING (point_id)
