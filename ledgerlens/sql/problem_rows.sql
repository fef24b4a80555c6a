-- Trades rows failing an issue rule, once per rule and column, with the reason.
SELECT trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, 'edge_spaces' AS rule, CAST('login_hash' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trades WHERE starts_with(login_hash, ' ') OR ends_with(login_hash, ' ')
UNION ALL
SELECT trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, 'special_characters' AS rule, CAST('login_hash' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trades WHERE regexp_matches(login_hash, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, 'long_string' AS rule, CAST('login_hash' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trades WHERE length(login_hash) > 50
UNION ALL
SELECT trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, 'edge_spaces' AS rule, CAST('server_hash' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trades WHERE starts_with(server_hash, ' ') OR ends_with(server_hash, ' ')
UNION ALL
SELECT trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, 'special_characters' AS rule, CAST('server_hash' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trades WHERE regexp_matches(server_hash, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, 'long_string' AS rule, CAST('server_hash' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trades WHERE length(server_hash) > 50
UNION ALL
SELECT trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, 'edge_spaces' AS rule, CAST('symbol' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trades WHERE starts_with(symbol, ' ') OR ends_with(symbol, ' ')
UNION ALL
SELECT trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, 'special_characters' AS rule, CAST('symbol' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trades WHERE regexp_matches(symbol, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, 'long_string' AS rule, CAST('symbol' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trades WHERE length(symbol) > 50
UNION ALL
SELECT trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, 'nonpositive_volume' AS rule, CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trades WHERE volume <= 0 AND contractsize > 0 AND NOT isnan(volume) AND NOT isnan(contractsize)
UNION ALL
SELECT trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, 'open_after_close' AS rule, CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trades WHERE open_time > close_time
UNION ALL
SELECT trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, 'missing_value' AS rule, CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trades WHERE trade_id IS NULL OR login_hash IS NULL OR server_hash IS NULL OR symbol IS NULL OR (volume IS NULL OR isnan(volume)) OR (contractsize IS NULL OR isnan(contractsize)) OR open_time IS NULL OR close_time IS NULL
UNION ALL
SELECT trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, 'long_holding' AS rule, CAST(NULL AS VARCHAR) AS column_name, CAST(floor((epoch_us(close_time) - epoch_us(open_time)) / 86400000000.0) AS INTEGER) AS holding_days
FROM trades WHERE floor((epoch_us(close_time) - epoch_us(open_time)) / 86400000000.0) > 365
UNION ALL
SELECT trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, 'duplicate_row', CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER) AS holding_days
FROM (SELECT *, row_number() OVER (PARTITION BY trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time) AS copy_no FROM trades)
WHERE copy_no > 1
