SELECT 'category' AS column, count(category) AS count, count(DISTINCT category) AS "unique",
  (SELECT category FROM enriched WHERE category IS NOT NULL GROUP BY category ORDER BY count(*) DESC, category LIMIT 1) AS top,
  coalesce((SELECT count(*) FROM enriched WHERE category IS NOT NULL GROUP BY category ORDER BY count(*) DESC, category LIMIT 1), 0) AS freq
FROM enriched
UNION ALL
SELECT 'description' AS column, count(description) AS count, count(DISTINCT description) AS "unique",
  (SELECT description FROM enriched WHERE description IS NOT NULL GROUP BY description ORDER BY count(*) DESC, description LIMIT 1) AS top,
  coalesce((SELECT count(*) FROM enriched WHERE description IS NOT NULL GROUP BY description ORDER BY count(*) DESC, description LIMIT 1), 0) AS freq
FROM enriched
UNION ALL
SELECT 'day_of_week' AS column, count(day_of_week) AS count, count(DISTINCT day_of_week) AS "unique",
  (SELECT day_of_week FROM enriched WHERE day_of_week IS NOT NULL GROUP BY day_of_week ORDER BY count(*) DESC, day_of_week LIMIT 1) AS top,
  coalesce((SELECT count(*) FROM enriched WHERE day_of_week IS NOT NULL GROUP BY day_of_week ORDER BY count(*) DESC, day_of_week LIMIT 1), 0) AS freq
FROM enriched
UNION ALL
SELECT 'district' AS column, count(district) AS count, count(DISTINCT district) AS "unique",
  (SELECT district FROM enriched WHERE district IS NOT NULL GROUP BY district ORDER BY count(*) DESC, district LIMIT 1) AS top,
  coalesce((SELECT count(*) FROM enriched WHERE district IS NOT NULL GROUP BY district ORDER BY count(*) DESC, district LIMIT 1), 0) AS freq
FROM enriched
UNION ALL
SELECT 'resolution' AS column, count(resolution) AS count, count(DISTINCT resolution) AS "unique",
  (SELECT resolution FROM enriched WHERE resolution IS NOT NULL GROUP BY resolution ORDER BY count(*) DESC, resolution LIMIT 1) AS top,
  coalesce((SELECT count(*) FROM enriched WHERE resolution IS NOT NULL GROUP BY resolution ORDER BY count(*) DESC, resolution LIMIT 1), 0) AS freq
FROM enriched
UNION ALL
SELECT 'address' AS column, count(address) AS count, count(DISTINCT address) AS "unique",
  (SELECT address FROM enriched WHERE address IS NOT NULL GROUP BY address ORDER BY count(*) DESC, address LIMIT 1) AS top,
  coalesce((SELECT count(*) FROM enriched WHERE address IS NOT NULL GROUP BY address ORDER BY count(*) DESC, address LIMIT 1), 0) AS freq
FROM enriched
