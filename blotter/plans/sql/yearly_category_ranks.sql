SELECT year, category, count(*) AS incidents,
       CAST(row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, category) AS INTEGER) AS rank
FROM enriched WHERE year IS NOT NULL AND category IS NOT NULL GROUP BY year, category
