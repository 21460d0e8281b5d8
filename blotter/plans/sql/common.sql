WITH feed AS (
  SELECT
    incident_id,
    CASE WHEN dates IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE dates END AS dates,
    CASE WHEN category IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE category END AS category,
    CASE WHEN descript IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE descript END AS description,
    CASE WHEN day_of_week IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE day_of_week END AS day_of_week,
    CASE WHEN pd_district IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE pd_district END AS district,
    CASE WHEN resolution IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE resolution END AS resolution,
    CASE WHEN address IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE address END AS address,
    CASE WHEN isnan(latitude_y) THEN NULL ELSE latitude_y END AS latitude_y,
    CASE WHEN isnan(longitude_x) THEN NULL ELSE longitude_x END AS longitude_x,
    received_at
  FROM incident_feed
), timed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(dates, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(dates, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(dates, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(dates, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(dates, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(dates, '%m/%d/%Y %H:%M')
    END AS ts
  FROM feed
), enriched AS (
  SELECT
    t.incident_id, t.ts, t.category, t.description, t.day_of_week, t.district, t.resolution, t.address,
    t.longitude_x AS latitude, t.latitude_y AS longitude, t.received_at,
    CAST(year(t.ts) AS INTEGER) AS year, CAST(month(t.ts) AS INTEGER) AS month,
    CAST(day(t.ts) AS INTEGER) AS day, CAST(hour(t.ts) AS INTEGER) AS hour,
    CAST(minute(t.ts) AS INTEGER) AS minute, dayname(t.ts) AS day_name,
    strftime(t.ts, '%Y-%m') AS year_month,
    CAST(coalesce(s.level, 0) AS INTEGER) AS severity
  FROM timed t LEFT JOIN severity_levels s ON s.category = t.category
), default_view AS (
  SELECT * FROM enriched
  WHERE year IN (SELECT DISTINCT year FROM enriched WHERE year IS NOT NULL ORDER BY year DESC LIMIT 2)
    AND district IS NOT NULL AND severity BETWEEN 1 AND 5
)
