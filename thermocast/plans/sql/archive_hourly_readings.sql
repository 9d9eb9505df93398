-- Cleaned hourly rows from archive responses whose arrays all match the time index.
WITH r AS (
  SELECT response_id, series_id, fetched_at, hourly.time AS t0, hourly.interval AS step, hourly.variables AS v,
         CASE WHEN hourly.interval > 0 THEN CAST(trunc((hourly.time_end - hourly.time) / hourly.interval) AS INTEGER) END AS n
  FROM archive_responses
),
valid AS (
  SELECT * FROM r
  WHERE n IS NOT NULL
    AND coalesce(len(v[1]), 0) = n AND coalesce(len(v[2]), 0) = n AND coalesce(len(v[3]), 0) = n
    AND coalesce(len(v[4]), 0) = n AND coalesce(len(v[5]), 0) = n AND coalesce(len(v[6]), 0) = n
    AND coalesce(len(v[7]), 0) = n
),
idx AS (SELECT *, unnest(range(1, n + 1)) AS i FROM valid),
vals AS (
  SELECT series_id, response_id, fetched_at, t0 + (i - 1) * step AS t,
         CASE WHEN NOT isnan(v[1][i]) THEN v[1][i] END AS temperature_2m,
         CASE WHEN NOT isnan(v[2][i]) THEN v[2][i] END AS relative_humidity_2m,
         CASE WHEN NOT isnan(v[3][i]) THEN v[3][i] END AS dew_point_2m,
         coalesce(CASE WHEN NOT isnan(v[4][i]) THEN v[4][i] END, 0.0) AS precipitation,
         CASE WHEN NOT isnan(v[5][i]) THEN v[5][i] END AS wind_speed_10m,
         CASE WHEN NOT isnan(v[6][i]) THEN v[6][i] END AS apparent_temperature,
         CASE WHEN NOT isnan(v[7][i]) AND v[7][i] = floor(v[7][i]) THEN TRY_CAST(v[7][i] AS SMALLINT) END AS weather_code
  FROM idx
),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, t ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM vals
  WHERE temperature_2m IS NOT NULL AND relative_humidity_2m IS NOT NULL AND dew_point_2m IS NOT NULL
    AND wind_speed_10m IS NOT NULL AND apparent_temperature IS NOT NULL AND weather_code IS NOT NULL
)
SELECT series_id, timezone('UTC', to_timestamp(t)) AS ts, temperature_2m, relative_humidity_2m, dew_point_2m,
       precipitation, wind_speed_10m, apparent_temperature, weather_code
FROM kept WHERE rn = 1
