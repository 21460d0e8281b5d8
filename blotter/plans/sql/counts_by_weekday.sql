, days(day_of_week, position) AS (VALUES ('Monday', 1), ('Tuesday', 2), ('Wednesday', 3), ('Thursday', 4),
                                         ('Friday', 5), ('Saturday', 6), ('Sunday', 7))
SELECT d.day_of_week, CAST(d.position AS INTEGER) AS position, count(v.day_of_week) AS incidents
FROM days d LEFT JOIN default_view v ON v.day_of_week = d.day_of_week
GROUP BY d.day_of_week, d.position
