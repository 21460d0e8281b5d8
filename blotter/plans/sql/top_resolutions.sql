SELECT resolution, count(*) AS incidents,
       CAST(row_number() OVER (ORDER BY count(*) DESC, resolution) AS INTEGER) AS rank
FROM enriched WHERE resolution IS NOT NULL GROUP BY resolution QUALIFY rank <= 10
