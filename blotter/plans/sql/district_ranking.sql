SELECT district, count(*) AS incidents,
       CAST(row_number() OVER (ORDER BY count(*) DESC, district) AS INTEGER) AS rank
FROM enriched WHERE district IS NOT NULL GROUP BY district
