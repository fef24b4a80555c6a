-- Each enabled account and currency with every trade of that account.
SELECT a.login_hash, a.server_hash, a.currency, t.trade_id, t.symbol, t.close_time
FROM (SELECT DISTINCT login_hash, server_hash, currency FROM users WHERE enable = 1) a
JOIN trades t ON a.login_hash = t.login_hash AND a.server_hash = t.server_hash
