, latest AS (SELECT DISTINCT year FROM enriched WHERE year IS NOT NULL ORDER BY year DESC LIMIT 2),
pairs AS (
  SELECT v.view_id, e.district, e.severity
  FROM dashboard_views v JOIN enriched e ON
    (CASE WHEN v.years IS NULL THEN e.year IN (SELECT year FROM latest)
          WHEN len(v.years) = 0 THEN TRUE ELSE coalesce(list_contains(v.years, e.year), FALSE) END)
    AND (CASE WHEN v.districts IS NULL THEN e.district IS NOT NULL
          WHEN len(v.districts) = 0 THEN TRUE ELSE coalesce(list_contains(v.districts, e.district), FALSE) END)
    AND (CASE WHEN v.categories IS NULL OR len(v.categories) = 0 THEN TRUE
          ELSE coalesce(list_contains(v.categories, e.category), FALSE) END)
    AND (CASE WHEN v.levels IS NULL THEN e.severity BETWEEN 1 AND 5
          WHEN len(v.levels) = 0 THEN TRUE ELSE coalesce(list_contains(v.levels, e.severity), FALSE) END)
), per_district AS (
  SELECT view_id, district, count(*) AS n FROM pairs WHERE district IS NOT NULL GROUP BY view_id, district
), top AS (
  SELECT view_id, district FROM per_district QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY n DESC, district) = 1
), totals AS (SELECT view_id, count(*) AS n, avg(severity) AS a FROM pairs GROUP BY view_id)
SELECT v.view_id, coalesce(t.n, 0) AS total_incidents, coalesce(t.a, 0.0) AS avg_severity,
       coalesce(tp.district, 'N/A') AS top_district
FROM dashboard_views v LEFT JOIN totals t USING (view_id) LEFT JOIN top tp USING (view_id)
