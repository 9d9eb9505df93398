-- Error, RMSE and bias of unique forecasts against observed daily values per model, lead and measure.
-- Reads the relation `daily` (daily station observations).
WITH fc AS (
  SELECT DISTINCT ON (series_id, model, issued_at, valid_day, lead_days) *
  FROM forecast_runs ORDER BY series_id, model, issued_at, valid_day, lead_days, forecast_id
),
pairs AS (
  SELECT f.model, f.lead_days, m.measure, m.fc, m.obs
  FROM fc f JOIN daily d ON d.series_id = f.series_id AND d.day = f.valid_day,
  LATERAL (VALUES ('tmax', f.tmax_f, d.tmax_f), ('tmin', f.tmin_f, d.tmin_f), ('tavg', f.tavg_f, d.tavg_f))
    AS m(measure, fc, obs)
  WHERE m.fc IS NOT NULL AND m.obs IS NOT NULL
)
SELECT model, lead_days, measure, count(*) AS n_pairs, avg(abs(obs - fc)) AS mae,
       sqrt(avg((obs - fc) * (obs - fc))) AS rmse, avg(fc - obs) AS bias
FROM pairs GROUP BY model, lead_days, measure
