-- Per station and column, landed lines whose time or measure is missing or unreadable.
-- Reads the relation `parsed` (parsed hourly lines).
WITH a AS (
  SELECT series_id, count(*) AS n_lines,
         count(*) FILTER (WHERE ts IS NULL) AS m_date,
         count(*) FILTER (WHERE temperature_2m IS NULL) AS m_t,
         count(*) FILTER (WHERE relative_humidity_2m IS NULL) AS m_rh,
         count(*) FILTER (WHERE dew_point_2m IS NULL) AS m_dew,
         count(*) FILTER (WHERE precipitation IS NULL) AS m_p,
         count(*) FILTER (WHERE wind_speed_10m IS NULL) AS m_w,
         count(*) FILTER (WHERE apparent_temperature IS NULL) AS m_at,
         count(*) FILTER (WHERE weather_code IS NULL) AS m_wc
  FROM parsed GROUP BY series_id
)
SELECT series_id, 'date' AS "column", n_lines, m_date AS n_missing FROM a
UNION ALL SELECT series_id, 'temperature_2m', n_lines, m_t FROM a
UNION ALL SELECT series_id, 'relative_humidity_2m', n_lines, m_rh FROM a
UNION ALL SELECT series_id, 'dew_point_2m', n_lines, m_dew FROM a
UNION ALL SELECT series_id, 'precipitation', n_lines, m_p FROM a
UNION ALL SELECT series_id, 'wind_speed_10m', n_lines, m_w FROM a
UNION ALL SELECT series_id, 'apparent_temperature', n_lines, m_at FROM a
UNION ALL SELECT series_id, 'weather_code', n_lines, m_wc FROM a
