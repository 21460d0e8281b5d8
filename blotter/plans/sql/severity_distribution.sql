SELECT v.severity, 'Level ' || v.severity || ': ' || coalesce(any_value(s.label), 'Unknown') AS label, count(*) AS incidents
FROM default_view v LEFT JOIN (SELECT DISTINCT level, label FROM severity_levels) s ON s.level = v.severity
GROUP BY v.severity
