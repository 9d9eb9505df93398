-- Mean daily average, maximum and minimum per station and day of year.
-- Reads the relation `daily` (daily station observations).
SELECT series_id, CAST(dayofyear(day) AS INTEGER) AS doy, count(*) AS n_days,
       avg(tavg_f) AS tavg_normal, avg(tmax_f) AS tmax_normal, avg(tmin_f) AS tmin_normal
FROM daily GROUP BY series_id, dayofyear(day)
