SELECT district, count(*) AS incidents, avg(severity) AS avg_severity
FROM enriched WHERE district IS NOT NULL GROUP BY district
