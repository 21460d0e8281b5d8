, usable AS (
  SELECT incident_id, category, ts, latitude, longitude
  FROM (SELECT * FROM enriched QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY received_at DESC) = 1)
  WHERE ts IS NOT NULL AND category IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT (latitude = 90 AND longitude = -120.5)
), pairs AS (
  SELECT a.category,
    2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 200 AS near,
    b.ts BETWEEN a.ts - INTERVAL 14 DAY AND a.ts + INTERVAL 14 DAY AS soon
  FROM usable a JOIN usable b ON a.category = b.category AND a.incident_id < b.incident_id
), counted AS (
  SELECT category, count(*) AS pairs, count(*) FILTER (near) AS near_pairs, count(*) FILTER (soon) AS soon_pairs,
    count(*) FILTER (near AND soon) AS repeat_pairs
  FROM pairs GROUP BY category
)
SELECT category, incidents, near_pairs, soon_pairs, repeat_pairs,
  CAST(near_pairs AS DOUBLE) * soon_pairs / pairs AS expected_pairs,
  CASE WHEN near_pairs * soon_pairs > 0 THEN repeat_pairs / (CAST(near_pairs AS DOUBLE) * soon_pairs / pairs) END AS ratio
FROM counted JOIN (SELECT category, count(*) AS incidents FROM usable GROUP BY category) USING (category)
