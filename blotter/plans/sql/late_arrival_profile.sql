, d AS (
  SELECT year_month, epoch_us(received_at) - epoch_us(ts) AS delay_us
  FROM enriched WHERE ts IS NOT NULL AND received_at IS NOT NULL
)
SELECT year_month, count(*) AS rows, count(*) FILTER (WHERE delay_us > 30 * 86400 * 1000000.0) AS late_rows,
       avg(delay_us) / 1000000.0 / 3600.0 AS mean_delay_hours,
       CAST(floor(max(delay_us) / 1000000.0 / 86400.0) AS BIGINT) AS max_delay_days
FROM d GROUP BY year_month
