SELECT day_of_week, count(*) AS incidents,
       CAST(row_number() OVER (ORDER BY count(*) DESC, day_of_week) AS INTEGER) AS rank
FROM enriched WHERE day_of_week IS NOT NULL GROUP BY day_of_week QUALIFY rank <= 10
