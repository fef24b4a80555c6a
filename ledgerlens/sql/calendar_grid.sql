-- Every report day crossed with every enabled account-trade pairing.
WITH accounts AS (SELECT DISTINCT login_hash, server_hash, currency FROM users WHERE enable = 1),
pairs AS (
  SELECT a.login_hash, a.server_hash, t.symbol, a.currency,
         min(t.close_time) OVER (PARTITION BY a.login_hash, a.server_hash, t.symbol) AS date_first_trade
  FROM accounts a JOIN trades t ON a.login_hash = t.login_hash AND a.server_hash = t.server_hash),
days AS (
  SELECT CAST(d AS DATE) AS dt_report
  FROM generate_series(TIMESTAMP '2020-06-01', TIMESTAMP '2020-09-30', INTERVAL 1 DAY) AS g(d))
SELECT days.dt_report, login_hash, server_hash, symbol, currency, date_first_trade
FROM days, pairs
