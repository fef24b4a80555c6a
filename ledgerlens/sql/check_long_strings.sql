-- Trades text values longer than 50 characters, one row per failing column.
SELECT *, 'login_hash' AS column_name FROM trades WHERE length(login_hash) > 50
UNION ALL
SELECT *, 'server_hash' FROM trades WHERE length(server_hash) > 50
UNION ALL
SELECT *, 'symbol' FROM trades WHERE length(symbol) > 50
