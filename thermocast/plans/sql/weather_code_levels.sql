-- Ordered levels of the weather code and of the previous reading's code, with reading counts.
-- Reads the relation `clean` (cleaned readings).
WITH l AS (
  SELECT coalesce(CAST(CAST(weather_code AS BIGINT) AS VARCHAR), 'nan') AS level,
         coalesce(CAST(CAST(lag(weather_code) OVER (PARTITION BY series_id ORDER BY ts) AS BIGINT) AS VARCHAR), 'nan')
           AS lag_level
  FROM clean
),
c AS (
  SELECT 'weather_code' AS "column", level, count(*) AS n_rows FROM l GROUP BY level
  UNION ALL SELECT 'weather_code_lag1', lag_level, count(*) FROM l GROUP BY lag_level
)
SELECT "column", level, CAST(row_number() OVER (PARTITION BY "column" ORDER BY level) - 1 AS INTEGER) AS position,
       n_rows
FROM c
