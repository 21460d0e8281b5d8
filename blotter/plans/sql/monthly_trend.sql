SELECT year_month, count(*) AS incidents FROM default_view WHERE year_month IS NOT NULL GROUP BY year_month
