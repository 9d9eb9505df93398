-- Cleaned hourly readings: one row per station and instant, latest landed line wins.
WITH parsed AS (
  SELECT
    series_id,
    CASE
      WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
        THEN try_strptime(date, '%Y-%m-%d %H:%M:%S%z')
      WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        THEN try_strptime(date || '+00:00', '%Y-%m-%d %H:%M:%S%z')
    END AS ts,
    CASE WHEN regexp_full_match(trim(temperature_2m), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(trim(temperature_2m) AS DOUBLE) END AS temperature_2m,
    CASE WHEN regexp_full_match(trim(relative_humidity_2m), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(trim(relative_humidity_2m) AS DOUBLE) END AS relative_humidity_2m,
    CASE WHEN regexp_full_match(trim(dew_point_2m), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(trim(dew_point_2m) AS DOUBLE) END AS dew_point_2m,
    CASE WHEN regexp_full_match(trim(precipitation), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(trim(precipitation) AS DOUBLE) END AS precipitation,
    CASE WHEN regexp_full_match(trim(wind_speed_10m), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(trim(wind_speed_10m) AS DOUBLE) END AS wind_speed_10m,
    CASE WHEN regexp_full_match(trim(apparent_temperature), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(trim(apparent_temperature) AS DOUBLE) END AS apparent_temperature,
    CASE WHEN regexp_full_match(trim(weather_code), '[+-]?\d+(\.0*)?') THEN TRY_CAST(TRY_CAST(trim(weather_code) AS DOUBLE) AS SMALLINT) END AS weather_code,
    source_file,
    ingested_at
  FROM hourly_obs
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, ts ORDER BY ingested_at DESC, source_file DESC) AS rn
  FROM parsed
  WHERE ts IS NOT NULL
)
SELECT series_id, timezone('UTC', ts) AS ts, temperature_2m, relative_humidity_2m, dew_point_2m,
       coalesce(precipitation, 0.0) AS precipitation, wind_speed_10m, apparent_temperature, weather_code
FROM ranked
WHERE rn = 1
  AND temperature_2m IS NOT NULL AND relative_humidity_2m IS NOT NULL AND dew_point_2m IS NOT NULL
  AND wind_speed_10m IS NOT NULL AND apparent_temperature IS NOT NULL AND weather_code IS NOT NULL
