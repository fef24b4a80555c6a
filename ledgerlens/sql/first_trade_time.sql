-- Earliest close time per account and raw symbol over all trades.
SELECT login_hash, server_hash, symbol, min(close_time) AS date_first_trade
FROM trades GROUP BY login_hash, server_hash, symbol
