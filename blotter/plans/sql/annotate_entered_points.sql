SELECT p.point_id, p.latitude, p.longitude, p.category, CAST(coalesce(s.level, 0) AS INTEGER) AS severity,
       coalesce(c.colour, 'gray') AS colour, 'Level ' || coalesce(s.level, 0) AS label, CAST(200 AS INTEGER) AS radius_m
FROM entered_points p
LEFT JOIN severity_levels s ON s.category = p.category
LEFT JOIN (SELECT DISTINCT level, colour FROM severity_levels) c ON c.level = s.level
