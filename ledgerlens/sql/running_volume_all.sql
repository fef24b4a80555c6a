-- Running valid volume over all series-days ordered by day, login, server and symbol, NULL last.
WITH daily AS (
  SELECT CAST(close_time AS DATE) AS dt_report, login_hash, server_hash,
         replace(symbol, ',', '') AS symbol,
         count(*) AS trade_count, sum(volume) AS daily_volume
  FROM trades
  WHERE volume <> 0 AND contractsize IS NOT NULL AND close_time IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT dt_report, login_hash, server_hash, symbol, daily_volume,
       sum(daily_volume) OVER (
         ORDER BY dt_report, login_hash ASC NULLS LAST, server_hash ASC NULLS LAST, symbol ASC NULLS LAST
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sum_volume_prev_all
FROM daily
