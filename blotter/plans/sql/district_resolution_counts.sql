SELECT district, resolution, count(*) AS incidents,
       count(*) / sum(count(*)) OVER (PARTITION BY district) AS share
FROM enriched WHERE district IS NOT NULL AND resolution IS NOT NULL GROUP BY district, resolution
