SELECT district, address, count(*) AS incidents,
       CAST(row_number() OVER (PARTITION BY district ORDER BY count(*) DESC, address) AS INTEGER) AS rank
FROM enriched WHERE district IS NOT NULL AND address IS NOT NULL
GROUP BY district, address
QUALIFY rank <= 10
