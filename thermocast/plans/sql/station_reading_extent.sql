-- Readings per station with first and last instants and local days.
-- Reads the relation `clean` (cleaned hourly readings).
SELECT c.series_id, count(*) AS n_rows, min(c.ts) AS first_ts, max(c.ts) AS last_ts,
       CAST(timezone(any_value(s.timezone), timezone('UTC', min(c.ts))) AS DATE) AS first_day,
       CAST(timezone(any_value(s.timezone), timezone('UTC', max(c.ts))) AS DATE) AS last_day
FROM clean c JOIN stations s USING (series_id)
GROUP BY c.series_id
