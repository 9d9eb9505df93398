-- Lead-1 ensemble degree days minus the degree days of the day-of-year normal.
-- Reads the relations `ens` (ensemble means) and `normals` (day-of-year normals).
WITH b AS (
  SELECT e.series_id, e.valid_day, e.ens_tavg AS fc_tavg, n.tavg_normal AS normal_tavg,
         coalesce(z.base_temp_f, 65.0) AS base
  FROM ens e
  LEFT JOIN normals n ON n.series_id = e.series_id AND n.doy = dayofyear(e.valid_day)
  LEFT JOIN stations s ON s.series_id = e.series_id
  LEFT JOIN zones z ON z.zone_id = s.zone_id
  WHERE e.lead_days = 1
)
SELECT series_id, valid_day, fc_tavg, normal_tavg,
       CASE WHEN fc_tavg IS NOT NULL AND normal_tavg IS NOT NULL
            THEN greatest(base - fc_tavg, 0.0) - greatest(base - normal_tavg, 0.0) END AS hdd_surprise,
       CASE WHEN fc_tavg IS NOT NULL AND normal_tavg IS NOT NULL
            THEN greatest(fc_tavg - base, 0.0) - greatest(normal_tavg - base, 0.0) END AS cdd_surprise
FROM b
