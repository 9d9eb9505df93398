-- Errors of today's and yesterday's persistence per station, holdout split and target.
-- Reads the relation `holdout` (daily features with their split).
WITH l AS (
  SELECT series_id, split, 'tmax' AS target, 'persistence_today' AS forecaster, tmax_f_D1 AS y, tmax_f AS p FROM holdout
  UNION ALL SELECT series_id, split, 'tmax', 'persistence_yesterday', tmax_f_D1, tmax_lag1 FROM holdout
  UNION ALL SELECT series_id, split, 'tmin', 'persistence_today', tmin_f_D1, tmin_f FROM holdout
  UNION ALL SELECT series_id, split, 'tmin', 'persistence_yesterday', tmin_f_D1, tmin_lag1 FROM holdout
)
SELECT series_id, split, target, forecaster, count(*) AS n_rows, avg(abs(y - p)) AS mae,
       sqrt(avg((y - p) * (y - p))) AS rmse
FROM l GROUP BY ALL
