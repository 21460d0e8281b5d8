, s AS (
  SELECT category,
         CASE WHEN substr(md5('split:42:' || CAST(incident_id AS VARCHAR)), 1, 8) < '4ccccccd' THEN 'test' ELSE 'train' END AS split
  FROM enriched WHERE description IS NOT NULL AND category IS NOT NULL
)
SELECT count(*) FILTER (WHERE split = 'train') AS train_rows, count(*) FILTER (WHERE split = 'test') AS test_rows,
       count(DISTINCT category) AS classes
FROM s
