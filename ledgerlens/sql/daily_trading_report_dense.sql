-- One row per report day, enabled account, currency and comma-free symbol, with filled volumes:
-- 7-day and running volume over all history, August-to-date volume, per-day login rank by
-- 7-day trade count, per login and symbol rank by 7-day volume, and the currency's position.
WITH accounts AS (
  SELECT DISTINCT login_hash, server_hash, currency FROM users WHERE enable = 1),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY login_hash, server_hash ORDER BY currency ASC NULLS LAST) AS row_number
  FROM accounts),
enabled AS (SELECT DISTINCT login_hash, server_hash FROM accounts),
cleaned AS (
  SELECT t.login_hash, t.server_hash, replace(t.symbol, ',', '') AS symbol, t.volume, t.contractsize, t.close_time
  FROM trades t JOIN enabled e ON t.login_hash = e.login_hash AND t.server_hash = e.server_hash),
series AS (
  SELECT login_hash, server_hash, symbol, min(close_time) AS date_first_trade FROM cleaned GROUP BY 1, 2, 3),
active AS (
  SELECT CAST(close_time AS DATE) AS d, login_hash, server_hash, symbol,
         count(*) AS trade_count, sum(volume) AS daily_volume
  FROM cleaned
  WHERE volume <> 0 AND contractsize IS NOT NULL AND close_time IS NOT NULL
  GROUP BY 1, 2, 3, 4),
days AS (
  SELECT CAST(g.d AS DATE) AS d FROM generate_series(TIMESTAMP '2020-06-01', TIMESTAMP '2020-09-30', INTERVAL 1 DAY) AS g(d)),
all_rows AS (
  SELECT d, login_hash, server_hash, symbol, trade_count, daily_volume, CAST(NULL AS TIMESTAMP) AS date_first_trade,
         false AS on_calendar
  FROM active
  UNION ALL
  SELECT days.d, s.login_hash, s.server_hash, s.symbol, 0, 0.0, s.date_first_trade, true
  FROM series s CROSS JOIN days),
windowed AS (
  SELECT *,
         sum(daily_volume) OVER w7 AS sum_volume_prev_7d,
         sum(trade_count) OVER w7 AS trades_7d,
         sum(daily_volume) OVER upto AS sum_volume_prev_all,
         sum(CASE WHEN d BETWEEN DATE '2020-08-01' AND DATE '2020-08-31' THEN daily_volume ELSE 0 END) OVER upto
           AS sum_volume_2020_08
  FROM all_rows
  WINDOW w7 AS (PARTITION BY login_hash, server_hash, symbol ORDER BY date_diff('day', DATE '1970-01-01', d)
                RANGE BETWEEN 6 PRECEDING AND CURRENT ROW),
         upto AS (PARTITION BY login_hash, server_hash, symbol ORDER BY date_diff('day', DATE '1970-01-01', d)
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
calendar_rows AS (
  SELECT *, sum(trades_7d) OVER (PARTITION BY d, login_hash) AS login_trades_7d
  FROM windowed WHERE on_calendar),
ranked AS (
  SELECT *,
         dense_rank() OVER (PARTITION BY d ORDER BY login_trades_7d DESC) AS rank_count_prev_7d,
         dense_rank() OVER (PARTITION BY login_hash, symbol ORDER BY sum_volume_prev_7d DESC) AS rank_volume_symbol_prev_7d
  FROM calendar_rows)
SELECT CAST(r.d AS TIMESTAMP) AS dt_report, r.login_hash, r.server_hash, r.symbol, n.currency,
       r.sum_volume_prev_7d, r.sum_volume_prev_all,
       CAST(r.rank_volume_symbol_prev_7d AS INTEGER) AS rank_volume_symbol_prev_7d,
       CAST(r.rank_count_prev_7d AS INTEGER) AS rank_count_prev_7d,
       r.sum_volume_2020_08, r.date_first_trade, CAST(n.row_number AS INTEGER) AS row_number
FROM ranked r JOIN numbered n ON r.login_hash = n.login_hash AND r.server_hash = n.server_hash
