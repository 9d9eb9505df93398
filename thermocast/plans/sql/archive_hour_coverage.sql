-- Per archive station: responses, windows, invalid responses and covered, overlapping, kept and dropped hours.
-- Reads the relation `kept` (archive hourly readings).
WITH r AS (
  SELECT series_id, hourly.time AS t0, hourly.time_end AS t1, hourly.interval AS step, hourly.variables AS v,
         CASE WHEN hourly.interval > 0 THEN CAST(trunc((hourly.time_end - hourly.time) / hourly.interval) AS INTEGER) END AS n
  FROM archive_responses
),
per AS (
  SELECT series_id, count(*) AS n_responses, count(DISTINCT (t0, t1)) AS n_windows,
         count(*) FILTER (WHERE NOT (n IS NOT NULL
           AND coalesce(len(v[1]), 0) = n AND coalesce(len(v[2]), 0) = n AND coalesce(len(v[3]), 0) = n
           AND coalesce(len(v[4]), 0) = n AND coalesce(len(v[5]), 0) = n AND coalesce(len(v[6]), 0) = n
           AND coalesce(len(v[7]), 0) = n)) AS n_invalid
  FROM r GROUP BY series_id
),
hours AS (
  SELECT DISTINCT series_id, t0, t1, t0 + i * step AS instant
  FROM (SELECT *, unnest(range(0, n)) AS i FROM r WHERE n > 0)
),
inst AS (SELECT series_id, instant, count(*) AS n_win FROM hours GROUP BY ALL),
cov AS (SELECT series_id, count(*) AS hours_covered, count(*) FILTER (WHERE n_win >= 2) AS hours_overlapping
        FROM inst GROUP BY series_id),
k AS (SELECT series_id, count(*) AS hours_kept FROM kept GROUP BY series_id)
SELECT per.series_id, n_responses, n_windows, n_invalid,
       coalesce(hours_covered, 0) AS hours_covered, coalesce(hours_overlapping, 0) AS hours_overlapping,
       coalesce(hours_kept, 0) AS hours_kept, coalesce(hours_covered, 0) - coalesce(hours_kept, 0) AS hours_dropped
FROM per LEFT JOIN cov USING (series_id) LEFT JOIN k USING (series_id)
