SELECT year, count(*) AS rows FROM enriched WHERE year IN
  (SELECT DISTINCT year FROM enriched WHERE year IS NOT NULL ORDER BY year DESC LIMIT 2)
GROUP BY year
