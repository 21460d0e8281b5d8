SELECT category, count(*) AS incidents,
       CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INTEGER) AS rank
FROM default_view WHERE category IS NOT NULL GROUP BY category QUALIFY rank <= 10
