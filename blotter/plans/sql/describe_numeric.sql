SELECT 'latitude' AS column, count(latitude) AS count, avg(latitude) AS mean,
  stddev_samp(latitude) AS std, CAST(min(latitude) AS DOUBLE) AS min,
  quantile_cont(latitude, 0.25) AS q25, quantile_cont(latitude, 0.5) AS q50, quantile_cont(latitude, 0.75) AS q75,
  CAST(max(latitude) AS DOUBLE) AS max FROM enriched
UNION ALL
SELECT 'longitude' AS column, count(longitude) AS count, avg(longitude) AS mean,
  stddev_samp(longitude) AS std, CAST(min(longitude) AS DOUBLE) AS min,
  quantile_cont(longitude, 0.25) AS q25, quantile_cont(longitude, 0.5) AS q50, quantile_cont(longitude, 0.75) AS q75,
  CAST(max(longitude) AS DOUBLE) AS max FROM enriched
UNION ALL
SELECT 'year' AS column, count(year) AS count, avg(year) AS mean,
  stddev_samp(year) AS std, CAST(min(year) AS DOUBLE) AS min,
  quantile_cont(year, 0.25) AS q25, quantile_cont(year, 0.5) AS q50, quantile_cont(year, 0.75) AS q75,
  CAST(max(year) AS DOUBLE) AS max FROM enriched
UNION ALL
SELECT 'month' AS column, count(month) AS count, avg(month) AS mean,
  stddev_samp(month) AS std, CAST(min(month) AS DOUBLE) AS min,
  quantile_cont(month, 0.25) AS q25, quantile_cont(month, 0.5) AS q50, quantile_cont(month, 0.75) AS q75,
  CAST(max(month) AS DOUBLE) AS max FROM enriched
UNION ALL
SELECT 'day' AS column, count(day) AS count, avg(day) AS mean,
  stddev_samp(day) AS std, CAST(min(day) AS DOUBLE) AS min,
  quantile_cont(day, 0.25) AS q25, quantile_cont(day, 0.5) AS q50, quantile_cont(day, 0.75) AS q75,
  CAST(max(day) AS DOUBLE) AS max FROM enriched
UNION ALL
SELECT 'hour' AS column, count(hour) AS count, avg(hour) AS mean,
  stddev_samp(hour) AS std, CAST(min(hour) AS DOUBLE) AS min,
  quantile_cont(hour, 0.25) AS q25, quantile_cont(hour, 0.5) AS q50, quantile_cont(hour, 0.75) AS q75,
  CAST(max(hour) AS DOUBLE) AS max FROM enriched
UNION ALL
SELECT 'minute' AS column, count(minute) AS count, avg(minute) AS mean,
  stddev_samp(minute) AS std, CAST(min(minute) AS DOUBLE) AS min,
  quantile_cont(minute, 0.25) AS q25, quantile_cont(minute, 0.5) AS q50, quantile_cont(minute, 0.75) AS q75,
  CAST(max(minute) AS DOUBLE) AS max FROM enriched
UNION ALL
SELECT 'severity' AS column, count(severity) AS count, avg(severity) AS mean,
  stddev_samp(severity) AS std, CAST(min(severity) AS DOUBLE) AS min,
  quantile_cont(severity, 0.25) AS q25, quantile_cont(severity, 0.5) AS q50, quantile_cont(severity, 0.75) AS q75,
  CAST(max(severity) AS DOUBLE) AS max FROM enriched
