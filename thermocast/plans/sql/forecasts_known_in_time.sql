-- Latest forecast per station, model and day received by local midnight of that day, with observations.
-- Reads the relation `daily` (daily station observations).
WITH cand AS (
  SELECT f.*, row_number() OVER (PARTITION BY f.series_id, f.model, f.valid_day
                                 ORDER BY f.issued_at DESC, f.forecast_id ASC) AS rn
  FROM forecast_runs f JOIN stations s USING (series_id)
  WHERE f.received_at <= timezone(s.timezone, CAST(f.valid_day AS TIMESTAMP))
)
SELECT c.series_id, c.model, c.valid_day, c.forecast_id, c.issued_at, c.lead_days,
       c.tmax_f AS fc_tmax, c.tmin_f AS fc_tmin, c.tavg_f AS fc_tavg,
       d.tmax_f AS obs_tmax, d.tmin_f AS obs_tmin, d.tavg_f AS obs_tavg
FROM cand c LEFT JOIN daily d ON d.series_id = c.series_id AND d.day = c.valid_day
WHERE c.rn = 1
