, latest AS (SELECT DISTINCT year FROM enriched WHERE year IS NOT NULL ORDER BY year DESC LIMIT 2),
pairs AS (
  SELECT v.view_id, e.*
  FROM dashboard_views v JOIN enriched e ON
    (CASE WHEN v.years IS NULL THEN e.year IN (SELECT year FROM latest)
          WHEN len(v.years) = 0 THEN TRUE ELSE coalesce(list_contains(v.years, e.year), FALSE) END)
    AND (CASE WHEN v.districts IS NULL THEN e.district IS NOT NULL
          WHEN len(v.districts) = 0 THEN TRUE ELSE coalesce(list_contains(v.districts, e.district), FALSE) END)
    AND (CASE WHEN v.categories IS NULL OR len(v.categories) = 0 THEN TRUE
          ELSE coalesce(list_contains(v.categories, e.category), FALSE) END)
    AND (CASE WHEN v.levels IS NULL THEN e.severity BETWEEN 1 AND 5
          WHEN len(v.levels) = 0 THEN TRUE ELSE coalesce(list_contains(v.levels, e.severity), FALSE) END)
), ranked AS (
  SELECT view_id, category, count(*) AS n, row_number() OVER (PARTITION BY view_id ORDER BY count(*) DESC, category) AS rank
  FROM pairs WHERE category IS NOT NULL GROUP BY view_id, category
), districts AS (SELECT DISTINCT view_id, district FROM pairs WHERE district IS NOT NULL),
days AS (
  SELECT * FROM (SELECT DISTINCT view_id FROM pairs)
  CROSS JOIN (VALUES ('Monday'), ('Tuesday'), ('Wednesday'), ('Thursday'), ('Friday'), ('Saturday'), ('Sunday')) AS d(item)
), charts AS (
  SELECT view_id, 'hour' AS chart, CAST(hour AS VARCHAR) AS item, '' AS series, count(*) AS value
  FROM pairs WHERE hour IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT d.view_id, 'weekday', d.item, '', count(p.view_id)
  FROM days d LEFT JOIN pairs p ON p.view_id = d.view_id AND p.day_of_week = d.item GROUP BY ALL
  UNION ALL
  SELECT view_id, 'month', year_month, '', count(*) FROM pairs WHERE year_month IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT view_id, 'category', category, '', n FROM ranked WHERE rank <= 10
  UNION ALL
  SELECT d.view_id, 'district_category', d.district, r.category, count(p.view_id)
  FROM districts d JOIN ranked r ON r.view_id = d.view_id AND r.rank <= 5
  LEFT JOIN pairs p ON p.view_id = d.view_id AND p.district = d.district AND p.category = r.category GROUP BY ALL
  UNION ALL
  SELECT view_id, 'severity', 'Level ' || p.severity || ': ' || coalesce(l.label, 'Unknown'), '', count(*)
  FROM pairs p LEFT JOIN (SELECT DISTINCT level, label FROM severity_levels) l ON l.level = p.severity GROUP BY ALL
  UNION ALL
  SELECT view_id, 'district_severity', district, '', avg(severity) FROM pairs WHERE district IS NOT NULL GROUP BY ALL
)
SELECT view_id, chart, item, series, CAST(value AS DOUBLE) AS value FROM charts
