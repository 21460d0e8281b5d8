SELECT e.severity, coalesce(any_value(s.colour), 'gray') AS colour, count(*) AS rows
FROM enriched e LEFT JOIN (SELECT DISTINCT level, colour FROM severity_levels) s ON s.level = e.severity
GROUP BY e.severity
