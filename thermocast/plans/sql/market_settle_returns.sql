-- Final settle per market and trade day (latest publication wins) and the return to the next trade day.
WITH final AS (
  SELECT DISTINCT ON (market, trade_day) market, trade_day, settle
  FROM market_bars ORDER BY market, trade_day, published_at DESC, bar_id DESC
),
w AS (
  SELECT market, trade_day, settle,
         lead(trade_day) OVER (PARTITION BY market ORDER BY trade_day) AS next_trade_day,
         lead(settle) OVER (PARTITION BY market ORDER BY trade_day) AS next_settle
  FROM final
)
SELECT market, trade_day, settle, next_trade_day,
       CASE WHEN settle IS NOT NULL AND settle <> 0 AND next_settle IS NOT NULL THEN next_settle / settle - 1 END
         AS next_return
FROM w
