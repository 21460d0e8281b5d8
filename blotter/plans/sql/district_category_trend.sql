SELECT district, category, year_month, count(*) AS incidents
FROM enriched WHERE district IS NOT NULL AND category IS NOT NULL AND year_month IS NOT NULL
GROUP BY district, category, year_month
