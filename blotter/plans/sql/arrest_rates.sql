SELECT year, category, count(*) AS incidents, count(*) FILTER (WHERE starts_with(resolution, 'ARREST')) AS arrests,
       count(*) FILTER (WHERE starts_with(resolution, 'ARREST')) / count(*) AS arrest_rate
FROM enriched WHERE year IS NOT NULL AND category IS NOT NULL
GROUP BY year, category
