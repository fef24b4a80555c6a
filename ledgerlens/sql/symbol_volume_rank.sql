-- Per login and comma-free symbol, dense rank of 7-day volume, largest first.
WITH daily AS (
  SELECT CAST(close_time AS DATE) AS dt_report, login_hash, server_hash,
         replace(symbol, ',', '') AS symbol,
         count(*) AS trade_count, sum(volume) AS daily_volume
  FROM trades
  WHERE volume <> 0 AND contractsize IS NOT NULL AND close_time IS NOT NULL
  GROUP BY 1, 2, 3, 4
),
rolled AS (
  SELECT *, sum(daily_volume) OVER (
           PARTITION BY login_hash, server_hash, symbol
           ORDER BY date_diff('day', DATE '1970-01-01', dt_report)
           RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS sum_volume_prev_7d
  FROM daily)
SELECT dt_report, login_hash, server_hash, symbol, sum_volume_prev_7d,
       CAST(dense_rank() OVER (PARTITION BY login_hash, symbol ORDER BY sum_volume_prev_7d DESC) AS INTEGER)
         AS rank_volume_symbol_prev_7d
FROM rolled
