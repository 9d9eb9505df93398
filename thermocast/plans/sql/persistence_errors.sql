-- Errors of "tomorrow's high equals today's" and "... yesterday's" over the last 20% of complete days.
-- Reads the relation `daily` (daily station observations).
WITH d AS (
  SELECT series_id, day, tmax_f,
         lag(tmax_f) OVER (PARTITION BY series_id ORDER BY day) AS prev,
         lead(tmax_f) OVER (PARTITION BY series_id ORDER BY day) AS label
  FROM daily
),
c AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY day) AS rn,
         count(*) OVER (PARTITION BY series_id) AS n
  FROM d WHERE tmax_f IS NOT NULL AND prev IS NOT NULL AND label IS NOT NULL
)
SELECT series_id, count(*) AS n_days,
       count(*) FILTER (WHERE rn > floor(CAST(n AS DOUBLE) * 0.8)) AS n_val,
       avg(abs(label - tmax_f)) FILTER (WHERE rn > floor(CAST(n AS DOUBLE) * 0.8)) AS mae_today,
       avg(abs(label - prev)) FILTER (WHERE rn > floor(CAST(n AS DOUBLE) * 0.8)) AS mae_yesterday
FROM c GROUP BY series_id
