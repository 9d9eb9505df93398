-- Daily rollup of cleaned readings per station and local day, with empty days inserted.
-- Reads the relation `clean` (cleaned hourly readings, ts as a UTC timestamp).
WITH local AS (
  SELECT c.*, CAST(timezone(s.timezone, timezone('UTC', c.ts)) AS DATE) AS day
  FROM clean c JOIN stations s USING (series_id)
),
agg AS (
  SELECT series_id, day,
         avg(temperature_2m) AS tavg_f, max(temperature_2m) AS tmax_f, min(temperature_2m) AS tmin_f,
         avg(relative_humidity_2m) AS rh_mean, avg(dew_point_2m) AS dew_mean, avg(wind_speed_10m) AS wind_mean,
         sum(precipitation) AS precip_sum, count(*) AS n_obs
  FROM local GROUP BY series_id, day
),
spine AS (
  SELECT series_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM agg GROUP BY series_id
)
SELECT sp.series_id, sp.day, a.tavg_f, a.tmax_f, a.tmin_f, a.rh_mean, a.dew_mean, a.wind_mean,
       coalesce(a.precip_sum, 0.0) AS precip_sum, coalesce(a.n_obs, 0) AS n_obs
FROM spine sp LEFT JOIN agg a USING (series_id, day)
