-- Per archive station: the latest response's location fields, response count and covered range.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, response_id DESC) AS rn,
         count(*) OVER (PARTITION BY series_id) AS n_responses,
         min(hourly.time) OVER (PARTITION BY series_id) AS t0,
         max(hourly.time_end) OVER (PARTITION BY series_id) AS t1
  FROM archive_responses
)
SELECT series_id, latitude, longitude, elevation, utc_offset_seconds, timezone, n_responses,
       timezone('UTC', to_timestamp(t0)) AS first_time, timezone('UTC', to_timestamp(t1)) AS last_time_end,
       ['temperature_2m', 'relative_humidity_2m', 'dew_point_2m', 'precipitation', 'wind_speed_10m',
        'apparent_temperature', 'weather_code'] AS variables
FROM ranked WHERE rn = 1
