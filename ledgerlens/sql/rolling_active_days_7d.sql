-- Per series and active day, the number of active days among it and the six days before.
WITH daily AS (
  SELECT CAST(close_time AS DATE) AS dt_report, login_hash, server_hash,
         replace(symbol, ',', '') AS symbol,
         count(*) AS trade_count, sum(volume) AS daily_volume
  FROM trades
  WHERE volume <> 0 AND contractsize IS NOT NULL AND close_time IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT dt_report, login_hash, server_hash, symbol, trade_count,
       CAST(count(*) OVER (
         PARTITION BY login_hash, server_hash, symbol
         ORDER BY date_diff('day', DATE '1970-01-01', dt_report)
         RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS INTEGER) AS active_days_7d
FROM daily
