-- Zone-weight-weighted degree days and temperature per market zone and day.
-- Reads the relation `dd` (station degree days).
SELECT s.zone_id, dd.day, CAST(count(*) AS INTEGER) AS n_stations, sum(s.zone_weight) AS weight_sum,
       sum(s.zone_weight * dd.hdd) / sum(s.zone_weight) AS hdd_index,
       sum(s.zone_weight * dd.cdd) / sum(s.zone_weight) AS cdd_index,
       sum(s.zone_weight * dd.tavg_f) / sum(s.zone_weight) AS tavg_index
FROM dd JOIN stations s USING (series_id)
WHERE s.zone_id IS NOT NULL AND s.zone_weight IS NOT NULL AND dd.tavg_f IS NOT NULL
GROUP BY s.zone_id, dd.day
