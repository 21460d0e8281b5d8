, latest AS (
  SELECT * FROM enriched QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY received_at DESC) = 1
), items AS (
  SELECT 'hour' AS chart, CAST(hour AS VARCHAR) AS item, * FROM latest WHERE hour IS NOT NULL
  UNION ALL
  SELECT 'weekday', day_of_week, * FROM latest
  WHERE day_of_week IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')
  UNION ALL
  SELECT 'month', year_month, * FROM latest WHERE year_month IS NOT NULL
  UNION ALL
  SELECT 'all', '', * FROM latest
)
SELECT chart, year, district, category, item, severity, count(*) AS incidents
FROM items GROUP BY ALL
