-- Per station and local day: clock hours, hours with a cleaned reading, readings and landed lines.
-- Reads the relations `clean` (cleaned readings) and `parsed` (parsed hourly lines).
WITH r AS (
  SELECT c.series_id, CAST(timezone(s.timezone, timezone('UTC', c.ts)) AS DATE) AS day, c.ts
  FROM clean c JOIN stations s USING (series_id)
),
per AS (
  SELECT series_id, day, count(DISTINCT date_trunc('hour', ts)) AS hours_with_reading, count(*) AS n_readings
  FROM r GROUP BY series_id, day
),
spine AS (
  SELECT series_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM per GROUP BY series_id
),
lines AS (
  SELECT p.series_id, CAST(timezone(s.timezone, p.ts) AS DATE) AS day, count(*) AS n_lines
  FROM parsed p JOIN stations s USING (series_id) WHERE p.ts IS NOT NULL GROUP BY ALL
)
SELECT sp.series_id, sp.day,
       CAST((epoch(timezone(s.timezone, CAST(sp.day + 1 AS TIMESTAMP)))
             - epoch(timezone(s.timezone, CAST(sp.day AS TIMESTAMP)))) / 3600 AS INTEGER) AS hours_in_day,
       CAST(coalesce(per.hours_with_reading, 0) AS INTEGER) AS hours_with_reading,
       coalesce(per.n_readings, 0) AS n_readings, coalesce(lines.n_lines, 0) AS n_lines,
       coalesce(per.hours_with_reading, 0) =
         CAST((epoch(timezone(s.timezone, CAST(sp.day + 1 AS TIMESTAMP)))
               - epoch(timezone(s.timezone, CAST(sp.day AS TIMESTAMP)))) / 3600 AS INTEGER) AS complete
FROM spine sp JOIN stations s USING (series_id)
LEFT JOIN per USING (series_id, day)
LEFT JOIN lines USING (series_id, day)
