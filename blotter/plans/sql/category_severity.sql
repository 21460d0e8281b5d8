SELECT category, CAST(any_value(severity) AS INTEGER) AS severity, count(*) AS rows FROM enriched GROUP BY category
