-- Lead-1 forecast errors on hot, cold and ordinary days (10 F from the day-of-year normal).
-- Reads the relations `daily` and `anom` (day-of-year departures).
WITH fc AS (
  SELECT DISTINCT ON (series_id, model, issued_at, valid_day, lead_days) *
  FROM forecast_runs WHERE lead_days = 1 ORDER BY series_id, model, issued_at, valid_day, lead_days, forecast_id
),
p AS (
  SELECT f.model, CASE WHEN a.tmax_anom >= 10 THEN 'hot' WHEN a.tmax_anom <= -10 THEN 'cold' ELSE 'ordinary' END AS day_class,
         f.tmax_f, d.tmax_f AS o_tmax, f.tmin_f, d.tmin_f AS o_tmin
  FROM fc f JOIN daily d ON d.series_id = f.series_id AND d.day = f.valid_day
  JOIN anom a ON a.series_id = f.series_id AND a.day = f.valid_day
  WHERE a.tmax_anom IS NOT NULL
),
l AS (
  SELECT model, 'tmax' AS target, day_class, tmax_f AS fc, o_tmax AS obs FROM p
  UNION ALL SELECT model, 'tmin', day_class, tmin_f, o_tmin FROM p
)
SELECT model, target, day_class, count(*) AS n_pairs, avg(abs(obs - fc)) AS mae, avg(fc - obs) AS bias
FROM l WHERE fc IS NOT NULL AND obs IS NOT NULL GROUP BY ALL
