-- Departures of each day's temperatures from the station's day-of-year normals.
-- Reads the relation `daily` (daily station observations).
SELECT series_id, day, CAST(dayofyear(day) AS INTEGER) AS doy,
       tavg_f - avg(tavg_f) OVER w AS tavg_anom,
       tmax_f - avg(tmax_f) OVER w AS tmax_anom,
       tmin_f - avg(tmin_f) OVER w AS tmin_anom
FROM daily
WINDOW w AS (PARTITION BY series_id, dayofyear(day))
