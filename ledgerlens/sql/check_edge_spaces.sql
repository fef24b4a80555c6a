-- Trades text values that start or end with U+0020, one row per failing column.
SELECT *, 'login_hash' AS column_name FROM trades WHERE starts_with(login_hash, ' ') OR ends_with(login_hash, ' ')
UNION ALL
SELECT *, 'server_hash' FROM trades WHERE starts_with(server_hash, ' ') OR ends_with(server_hash, ' ')
UNION ALL
SELECT *, 'symbol' FROM trades WHERE starts_with(symbol, ' ') OR ends_with(symbol, ' ')
