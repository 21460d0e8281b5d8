SELECT 'category' AS column, count(DISTINCT category) AS "distinct" FROM enriched
UNION ALL
SELECT 'description' AS column, count(DISTINCT description) AS "distinct" FROM enriched
UNION ALL
SELECT 'day_of_week' AS column, count(DISTINCT day_of_week) AS "distinct" FROM enriched
UNION ALL
SELECT 'district' AS column, count(DISTINCT district) AS "distinct" FROM enriched
UNION ALL
SELECT 'resolution' AS column, count(DISTINCT resolution) AS "distinct" FROM enriched
