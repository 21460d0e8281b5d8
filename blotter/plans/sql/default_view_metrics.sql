SELECT count(*) AS total_incidents, coalesce(avg(severity), 0.0) AS avg_severity,
       coalesce((SELECT district FROM default_view WHERE district IS NOT NULL
                 GROUP BY district ORDER BY count(*) DESC, district LIMIT 1), 'N/A') AS top_district
FROM default_view
