SELECT 'year' AS kind, CAST(year AS VARCHAR) AS value, CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS position
FROM (SELECT DISTINCT year FROM enriched WHERE year IS NOT NULL)
UNION ALL
SELECT 'district', district, CAST(row_number() OVER (ORDER BY district) AS INTEGER)
FROM (SELECT DISTINCT district FROM enriched WHERE district IS NOT NULL)
UNION ALL
SELECT 'category', category, CAST(row_number() OVER (ORDER BY category) AS INTEGER)
FROM (SELECT DISTINCT category FROM enriched WHERE category IS NOT NULL)
