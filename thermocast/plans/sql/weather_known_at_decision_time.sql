-- Forecasts known at local midnight of their day, the weather known by then, and the day's outcome.
-- Reads the relations `parsed` (landed lines), `aligned` (forecasts known in time) and `dd` (degree days).
WITH early_lines AS (
  SELECT p.*, CAST(timezone(s.timezone, p.ts) AS DATE) AS day, s.timezone AS zone
  FROM parsed p JOIN stations s USING (series_id)
  WHERE p.ts IS NOT NULL
),
early_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, ts ORDER BY ingested_at DESC, source_file DESC) AS rn
  FROM early_lines
  WHERE ingested_at <= timezone(zone, CAST(day + 1 AS TIMESTAMP))
),
early AS (
  SELECT series_id, day, max(temperature_2m) AS tmax, min(temperature_2m) AS tmin, avg(temperature_2m) AS tavg
  FROM early_ranked
  WHERE rn = 1 AND temperature_2m IS NOT NULL AND relative_humidity_2m IS NOT NULL AND dew_point_2m IS NOT NULL
    AND wind_speed_10m IS NOT NULL AND apparent_temperature IS NOT NULL AND weather_code IS NOT NULL
  GROUP BY series_id, day
),
previous AS (
  SELECT a.series_id, a.model, a.valid_day, f.tmax_f, f.tmin_f, f.tavg_f,
         row_number() OVER (PARTITION BY a.series_id, a.model, a.valid_day ORDER BY f.issued_at DESC, f.forecast_id) AS rn
  FROM aligned a
  JOIN stations s USING (series_id)
  JOIN forecast_runs f ON f.series_id = a.series_id AND f.model = a.model AND f.valid_day = a.valid_day
   AND f.issued_at < a.issued_at AND f.received_at <= timezone(s.timezone, CAST(f.valid_day AS TIMESTAMP))
),
normals AS (
  SELECT a.series_id, a.valid_day, avg(e.tavg) AS normal_tavg
  FROM (SELECT DISTINCT series_id, valid_day FROM aligned) a
  JOIN early e ON e.series_id = a.series_id AND e.day < a.valid_day AND month(e.day) = month(a.valid_day)
  GROUP BY a.series_id, a.valid_day
)
SELECT a.series_id, a.model, a.valid_day, a.lead_days, a.fc_tmax, a.fc_tmin, a.fc_tavg,
       a.fc_tmax - p.tmax_f AS tmax_delta, a.fc_tmin - p.tmin_f AS tmin_delta, a.fc_tavg - p.tavg_f AS tavg_delta,
       e.tmax AS tmax_lag1, e.tmin AS tmin_lag1, e.tavg AS tavg_lag1,
       n.normal_tavg, a.fc_tavg - n.normal_tavg AS tavg_anom,
       CAST(isodow(a.valid_day) - 1 AS INTEGER) AS dow, CAST(dayofyear(a.valid_day) AS INTEGER) AS doy,
       CAST(month(a.valid_day) AS INTEGER) AS month,
       a.obs_tmax AS y_tmax, a.obs_tmin AS y_tmin, dd.hdd AS y_hdd, dd.cdd AS y_cdd
FROM aligned a
LEFT JOIN previous p ON p.series_id = a.series_id AND p.model = a.model AND p.valid_day = a.valid_day AND p.rn = 1
LEFT JOIN early e ON e.series_id = a.series_id AND e.day = a.valid_day - 1
LEFT JOIN normals n ON n.series_id = a.series_id AND n.valid_day = a.valid_day
LEFT JOIN dd ON dd.series_id = a.series_id AND dd.day = a.valid_day
