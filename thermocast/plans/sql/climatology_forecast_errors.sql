-- Day-of-year climatology from training rows, scored on validation rows per station and target.
-- Reads the relation `holdout` (daily features with their split).
WITH clim AS (
  SELECT series_id, doy, avg(tmax_f) AS c_tmax, avg(tmin_f) AS c_tmin
  FROM holdout WHERE split = 'train' GROUP BY ALL
),
v AS (
  SELECT h.series_id, h.tmax_f_D1, h.tmin_f_D1, c.c_tmax, c.c_tmin
  FROM holdout h LEFT JOIN clim c ON c.series_id = h.series_id AND c.doy = dayofyear(h.day + 1)
  WHERE h.split = 'validation'
),
l AS (
  SELECT series_id, 'tmax' AS target, tmax_f_D1 AS y, c_tmax AS p FROM v
  UNION ALL SELECT series_id, 'tmin', tmin_f_D1, c_tmin FROM v
),
t AS (SELECT DISTINCT series_id, unnest(['tmax', 'tmin']) AS target FROM holdout)
SELECT t.series_id, t.target, count(l.p) AS n_rows,
       avg(abs(l.y - l.p)) AS mae, sqrt(avg((l.y - l.p) * (l.y - l.p))) AS rmse
FROM t LEFT JOIN l ON l.series_id = t.series_id AND l.target = t.target AND l.p IS NOT NULL
GROUP BY t.series_id, t.target
