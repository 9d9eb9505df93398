-- Each forecast minus the same model's forecast of the same day with one more day of lead.
WITH fc AS (
  SELECT DISTINCT ON (series_id, model, issued_at, valid_day, lead_days) *
  FROM forecast_runs ORDER BY series_id, model, issued_at, valid_day, lead_days, forecast_id
)
SELECT a.series_id, a.model, a.valid_day, a.lead_days,
       a.tmax_f - b.tmax_f AS tmax_delta, a.tmin_f - b.tmin_f AS tmin_delta, a.tavg_f - b.tavg_f AS tavg_delta
FROM fc a JOIN fc b
  ON a.series_id = b.series_id AND a.model = b.model AND a.valid_day = b.valid_day AND b.lead_days = a.lead_days + 1
WHERE a.lead_days IN (1, 2)
