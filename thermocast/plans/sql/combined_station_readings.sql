-- Archive and uploaded readings in one table; the uploaded row wins on a shared station instant.
-- Reads the relations `arch` (archive hourly readings) and `clean` (cleaned uploaded readings).
WITH u AS (
  SELECT *, 'upload' AS source, 1 AS pri FROM clean
  UNION ALL SELECT *, 'archive', 0 FROM arch
),
r AS (SELECT *, row_number() OVER (PARTITION BY series_id, ts ORDER BY pri DESC) AS rn FROM u)
SELECT series_id, ts, temperature_2m, relative_humidity_2m, dew_point_2m, precipitation, wind_speed_10m,
       apparent_temperature, weather_code, source
FROM r WHERE rn = 1
