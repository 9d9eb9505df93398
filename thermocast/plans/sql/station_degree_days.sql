-- Heating and cooling degree days per station and day against the zone base (65 F without a zone).
-- Reads the relation `daily` (daily station observations).
SELECT d.series_id, d.day, d.tavg_f, coalesce(z.base_temp_f, 65.0) AS base_temp_f,
       CASE WHEN d.tavg_f IS NOT NULL THEN greatest(coalesce(z.base_temp_f, 65.0) - d.tavg_f, 0.0) END AS hdd,
       CASE WHEN d.tavg_f IS NOT NULL THEN greatest(d.tavg_f - coalesce(z.base_temp_f, 65.0), 0.0) END AS cdd
FROM daily d
LEFT JOIN stations s USING (series_id)
LEFT JOIN zones z ON z.zone_id = s.zone_id
