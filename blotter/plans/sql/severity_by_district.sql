SELECT district, avg(severity) AS avg_severity, count(*) AS incidents,
       CAST(row_number() OVER (ORDER BY avg(severity) DESC, district) AS INTEGER) AS rank
FROM enriched WHERE district IS NOT NULL GROUP BY district
