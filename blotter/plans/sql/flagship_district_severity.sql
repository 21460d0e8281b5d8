SELECT district, count(*) AS incidents, avg(severity) AS avg_severity,
       CAST(row_number() OVER (ORDER BY avg(severity) DESC, district) AS INTEGER) AS rank
FROM default_view GROUP BY district
