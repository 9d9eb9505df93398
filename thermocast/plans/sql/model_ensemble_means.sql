-- Mean forecast over models per station, valid day and lead, with the spread of Tmax.
WITH fc AS (
  SELECT DISTINCT ON (series_id, model, issued_at, valid_day, lead_days) *
  FROM forecast_runs ORDER BY series_id, model, issued_at, valid_day, lead_days, forecast_id
),
per_model AS (
  SELECT series_id, valid_day, lead_days, model, avg(tmax_f) AS tmax, avg(tmin_f) AS tmin, avg(tavg_f) AS tavg,
         max(tmax_f) AS hi, min(tmax_f) AS lo
  FROM fc GROUP BY series_id, valid_day, lead_days, model
)
SELECT series_id, valid_day, lead_days, CAST(count(*) AS INTEGER) AS n_models, avg(tmax) AS ens_tmax,
       avg(tmin) AS ens_tmin, avg(tavg) AS ens_tavg, max(hi) - min(lo) AS spread_tmax
FROM per_model GROUP BY series_id, valid_day, lead_days
