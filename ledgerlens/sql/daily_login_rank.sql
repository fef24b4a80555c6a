-- Per day, dense rank of login hashes descending with a NULL login first.
WITH daily AS (
  SELECT CAST(close_time AS DATE) AS dt_report, login_hash, server_hash,
         replace(symbol, ',', '') AS symbol,
         count(*) AS trade_count, sum(volume) AS daily_volume
  FROM trades
  WHERE volume <> 0 AND contractsize IS NOT NULL AND close_time IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT dt_report, login_hash, server_hash, symbol,
       CAST(dense_rank() OVER (PARTITION BY dt_report ORDER BY login_hash DESC NULLS FIRST) AS INTEGER)
         AS rank_count_prev_7d
FROM daily
