SELECT hour, avg(severity) AS avg_severity, count(*) AS incidents FROM enriched WHERE hour IS NOT NULL GROUP BY hour
