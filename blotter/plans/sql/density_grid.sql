, pts AS (
  SELECT longitude AS lon, greatest(least(latitude, 85.0511), -85.0511) AS lat, 256.0 * pow(2, 12) / 15 AS s
  FROM default_view WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT CAST(floor(s * (lon + 180) / 360) AS BIGINT) AS cell_x,
       CAST(floor(s * (1 - asinh(tan(radians(lat))) / pi()) / 2) AS BIGINT) AS cell_y,
       count(*) AS weight
FROM pts GROUP BY 1, 2
