, lv AS (SELECT DISTINCT e.severity, coalesce(s.label, 'Unknown') AS label
         FROM enriched e LEFT JOIN (SELECT DISTINCT level, label FROM severity_levels) s ON s.level = e.severity)
SELECT severity, label, 'Level ' || severity AS level_text, 'Level ' || severity || ': ' || label AS level_label,
       'Severity ' || severity || ': ' || label AS severity_text
FROM lv
