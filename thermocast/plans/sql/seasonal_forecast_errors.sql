-- Errors of each model's lead-1 forecast and of yesterday's persistence by season and target.
-- Reads the relation `daily` (daily station observations).
WITH fc AS (
  SELECT DISTINCT ON (series_id, model, issued_at, valid_day, lead_days) *
  FROM forecast_runs WHERE lead_days = 1 ORDER BY series_id, model, issued_at, valid_day, lead_days, forecast_id
),
m AS (
  SELECT f.model AS forecaster, f.valid_day, 'tmax' AS target, f.tmax_f AS fc, d.tmax_f AS obs
  FROM fc f JOIN daily d ON d.series_id = f.series_id AND d.day = f.valid_day
  UNION ALL
  SELECT f.model, f.valid_day, 'tmin', f.tmin_f, d.tmin_f
  FROM fc f JOIN daily d ON d.series_id = f.series_id AND d.day = f.valid_day
),
pers AS (
  SELECT 'persistence' AS forecaster, day AS valid_day, 'tmax' AS target,
         lag(tmax_f) OVER (PARTITION BY series_id ORDER BY day) AS fc, tmax_f AS obs FROM daily
  UNION ALL
  SELECT 'persistence', day, 'tmin', lag(tmin_f) OVER (PARTITION BY series_id ORDER BY day), tmin_f FROM daily
),
allp AS (SELECT * FROM m UNION ALL SELECT * FROM pers)
SELECT forecaster, target,
       CASE WHEN month(valid_day) IN (12, 1, 2) THEN 'winter' WHEN month(valid_day) IN (3, 4, 5) THEN 'spring'
            WHEN month(valid_day) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
       count(*) AS n_pairs, avg(abs(obs - fc)) AS mae, sqrt(avg((obs - fc) * (obs - fc))) AS rmse
FROM allp WHERE fc IS NOT NULL AND obs IS NOT NULL GROUP BY ALL
