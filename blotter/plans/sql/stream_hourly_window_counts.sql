, w AS (
  SELECT date_trunc('hour', ts) AS window_start, received_at FROM enriched WHERE ts IS NOT NULL
)
SELECT window_start,
       count(*) FILTER (WHERE received_at <= window_start + INTERVAL 1 HOUR + INTERVAL 30 DAY) AS incidents,
       count(*) FILTER (WHERE received_at > window_start + INTERVAL 1 HOUR + INTERVAL 30 DAY) AS late_dropped
FROM w GROUP BY window_start
HAVING count(*) FILTER (WHERE received_at <= window_start + INTERVAL 1 HOUR + INTERVAL 30 DAY) > 0
