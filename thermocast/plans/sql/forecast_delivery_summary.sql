-- Per model: messages, distinct forecasts, resends, late arrivals, worst delay and missing daily runs.
WITH m AS (
  SELECT f.*, s.timezone,
         s.timezone IS NOT NULL AND f.received_at >= timezone(s.timezone, CAST(f.valid_day AS TIMESTAMP)) AS late
  FROM forecast_runs f LEFT JOIN stations s USING (series_id)
),
per AS (
  SELECT model, count(*) AS n_messages,
         count(DISTINCT (series_id, issued_at, valid_day, lead_days)) AS n_forecasts,
         count(*) FILTER (WHERE late) AS n_late,
         max(epoch(received_at) - epoch(issued_at)) / 3600.0 AS max_delay_hours
  FROM m GROUP BY model
),
issued AS (SELECT DISTINCT model, series_id, CAST(timezone('UTC', issued_at) AS DATE) AS d FROM forecast_runs),
span AS (SELECT model, min(d) AS d0, max(d) AS d1 FROM issued GROUP BY model),
miss AS (
  SELECT i.model, sum(datediff('day', s.d0, s.d1) + 1 - i.n) AS missing_runs
  FROM (SELECT model, series_id, count(*) AS n FROM issued GROUP BY ALL) i JOIN span s USING (model)
  GROUP BY i.model
)
SELECT per.model, n_messages, n_forecasts, n_messages - n_forecasts AS n_resent, n_late, max_delay_hours,
       CAST(coalesce(missing_runs, 0) AS BIGINT) AS missing_runs
FROM per LEFT JOIN miss USING (model)
