-- The 28 daily features and next-day labels over each station's trailing ten years.
-- Reads the relation `daily` (daily station observations).
WITH last AS (
  SELECT series_id, max(day) AS last_day FROM daily GROUP BY series_id
),
kept AS (
  SELECT d.* FROM daily d JOIN last l USING (series_id)
  WHERE d.day >= CAST(l.last_day - INTERVAL 10 YEAR AS DATE)
),
f AS (
  SELECT series_id, day, tavg_f, tmax_f, tmin_f, rh_mean, dew_mean, wind_mean, precip_sum,
    lag(tavg_f) OVER w AS tavg_lag1, lag(tmax_f) OVER w AS tmax_lag1, lag(tmin_f) OVER w AS tmin_lag1,
    lag(rh_mean) OVER w AS rh_lag1, lag(wind_mean) OVER w AS wind_lag1, lag(precip_sum) OVER w AS precip_lag1,
    avg(tavg_f) OVER p3 AS tavg_roll3, avg(tavg_f) OVER p7 AS tavg_roll7,
    avg(tmax_f) OVER p3 AS tmax_roll3, avg(tmax_f) OVER p7 AS tmax_roll7,
    avg(tmin_f) OVER p3 AS tmin_roll3, avg(tmin_f) OVER p7 AS tmin_roll7,
    avg(rh_mean) OVER p3 AS rh_roll3, avg(rh_mean) OVER p7 AS rh_roll7,
    avg(wind_mean) OVER p3 AS wind_roll3, avg(wind_mean) OVER p7 AS wind_roll7,
    sum(precip_sum) OVER p3 AS rain_roll3, sum(precip_sum) OVER p7 AS rain_roll7,
    CAST(isodow(day) - 1 AS INTEGER) AS dow, CAST(dayofyear(day) AS INTEGER) AS doy, CAST(month(day) AS INTEGER) AS month,
    lead(tmax_f) OVER w AS tmax_f_D1, lead(tmin_f) OVER w AS tmin_f_D1
  FROM kept
  WINDOW w AS (PARTITION BY series_id ORDER BY day),
         p3 AS (PARTITION BY series_id ORDER BY day ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
         p7 AS (PARTITION BY series_id ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT * FROM f
WHERE COLUMNS(*) IS NOT NULL
