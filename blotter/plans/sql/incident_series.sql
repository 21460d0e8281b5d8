, latest AS (
  SELECT * FROM enriched QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY received_at DESC) = 1
), placed AS (
  SELECT upper(trim(regexp_replace(address, '\s+', ' ', 'g'))) AS address, ts, severity
  FROM latest WHERE ts IS NOT NULL AND address IS NOT NULL
), marked AS (
  SELECT *, ts - lag(ts) OVER (PARTITION BY address ORDER BY ts) <= INTERVAL 168 HOURS AS goes_on FROM placed
), numbered AS (
  SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY address ORDER BY ts ROWS UNBOUNDED PRECEDING) AS series FROM marked
)
SELECT address, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS incidents, avg(severity) AS avg_severity
FROM numbered GROUP BY address, series HAVING count(*) > 1
