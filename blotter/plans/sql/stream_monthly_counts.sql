SELECT year_month, count(*) AS incidents FROM enriched WHERE year_month IS NOT NULL GROUP BY year_month
