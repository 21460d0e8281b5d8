, cats AS (
  SELECT category, CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INTEGER) AS category_rank
  FROM enriched WHERE category IS NOT NULL GROUP BY category
), districts AS (SELECT DISTINCT district FROM enriched WHERE district IS NOT NULL),
counts AS (SELECT district, category, count(*) AS n FROM enriched GROUP BY district, category)
SELECT d.district, c.category, c.category_rank, coalesce(n.n, 0) AS incidents
FROM districts d CROSS JOIN cats c LEFT JOIN counts n ON n.district = d.district AND n.category = c.category
