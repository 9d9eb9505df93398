-- Per station, model and measure: least-squares correction of forecasts to observations.
-- Reads the relation `aligned` (forecasts known in time, paired with observations).
WITH p AS (
  SELECT series_id, model, 'tmax' AS measure, fc_tmax AS x, obs_tmax AS y FROM aligned
  UNION ALL SELECT series_id, model, 'tmin', fc_tmin, obs_tmin FROM aligned
),
q AS (SELECT * FROM p WHERE x IS NOT NULL AND y IS NOT NULL),
fit AS (
  SELECT series_id, model, measure, count(*) AS n_pairs,
         CASE WHEN count(*) >= 2 AND min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
         CASE WHEN count(*) >= 2 AND min(x) < max(x) THEN regr_slope(y, x) END AS slope
  FROM q GROUP BY ALL
)
SELECT f.series_id, f.model, f.measure, f.n_pairs, f.intercept, f.slope,
       sqrt(avg((q.y - q.x) * (q.y - q.x))) AS rmse_raw,
       sqrt(avg((q.y - (f.intercept + f.slope * q.x)) * (q.y - (f.intercept + f.slope * q.x)))) AS rmse_corrected
FROM fit f JOIN q USING (series_id, model, measure)
GROUP BY f.series_id, f.model, f.measure, f.n_pairs, f.intercept, f.slope
