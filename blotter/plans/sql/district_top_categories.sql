, top AS (
  SELECT category, CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INTEGER) AS category_rank
  FROM default_view WHERE category IS NOT NULL GROUP BY category ORDER BY count(*) DESC, category LIMIT 5
), districts AS (SELECT DISTINCT district FROM default_view WHERE district IS NOT NULL)
SELECT d.district, t.category, t.category_rank,
       (SELECT count(*) FROM default_view v WHERE v.district = d.district AND v.category = t.category) AS incidents
FROM districts d, top t
