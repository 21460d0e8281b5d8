SELECT district, year_month, count(*) AS incidents, avg(severity) AS avg_severity
FROM default_view WHERE district IS NOT NULL AND year_month IS NOT NULL GROUP BY district, year_month
