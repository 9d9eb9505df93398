-- Monthly anomaly level and spread and missing-hour share per station.
-- Reads the relations `anom` (day-of-year departures) and `completeness` (local day completeness).
WITH a AS (
  SELECT series_id, CAST(date_trunc('month', day) AS DATE) AS month_start, CAST(count(*) AS INTEGER) AS n_days,
         avg(tavg_anom) AS mean_tavg_anom, stddev_samp(tavg_anom) AS sd_tavg_anom
  FROM anom GROUP BY ALL
),
c AS (
  SELECT series_id, CAST(date_trunc('month', day) AS DATE) AS month_start,
         1 - sum(hours_with_reading) / sum(hours_in_day) AS missing_hour_share
  FROM completeness GROUP BY ALL
)
SELECT a.*, c.missing_hour_share FROM a LEFT JOIN c USING (series_id, month_start)
