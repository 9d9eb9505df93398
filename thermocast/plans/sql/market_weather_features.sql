-- Next-day market return label with zone-weighted degree-day surprises, calendar terms and the lagged return.
-- Reads the relations `rets` (market settle returns) and `sur` (degree-day surprises).
WITH r2 AS (
  SELECT *, lag(next_return) OVER (PARTITION BY market ORDER BY trade_day) AS ret_lag1 FROM rets
),
zs AS (
  SELECT st.zone_id, CAST(su.valid_day - INTERVAL 1 DAY AS DATE) AS trade_day,
         sum(CASE WHEN su.hdd_surprise IS NOT NULL THEN st.zone_weight * su.hdd_surprise END)
           / sum(CASE WHEN su.hdd_surprise IS NOT NULL THEN st.zone_weight END) AS hdd_surprise,
         sum(CASE WHEN su.cdd_surprise IS NOT NULL THEN st.zone_weight * su.cdd_surprise END)
           / sum(CASE WHEN su.cdd_surprise IS NOT NULL THEN st.zone_weight END) AS cdd_surprise
  FROM sur su JOIN stations st USING (series_id)
  WHERE st.zone_id IS NOT NULL AND st.zone_weight IS NOT NULL
  GROUP BY ALL
)
SELECT r2.market, z.zone_id, r2.trade_day, CAST(isodow(r2.trade_day) - 1 AS INTEGER) AS dow,
       CAST(month(r2.trade_day) AS INTEGER) AS month, zs.hdd_surprise, zs.cdd_surprise, r2.ret_lag1,
       r2.next_return AS label_return
FROM r2
LEFT JOIN zones z ON z.market = r2.market
LEFT JOIN zs ON zs.zone_id = z.zone_id AND zs.trade_day = r2.trade_day
WHERE r2.next_return IS NOT NULL
