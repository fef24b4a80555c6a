-- Raw feed rows failing an issue rule, once per rule and column, with the reason.
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'edge_spaces' AS rule, CAST('file_name' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE starts_with(file_name, ' ') OR ends_with(file_name, ' ')
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'special_characters' AS rule, CAST('file_name' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE regexp_matches(file_name, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'long_string' AS rule, CAST('file_name' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE length(file_name) > 50
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'edge_spaces' AS rule, CAST('trade_id' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE starts_with(trade_id, ' ') OR ends_with(trade_id, ' ')
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'special_characters' AS rule, CAST('trade_id' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE regexp_matches(trade_id, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'long_string' AS rule, CAST('trade_id' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE length(trade_id) > 50
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'edge_spaces' AS rule, CAST('login_hash' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE starts_with(login_hash, ' ') OR ends_with(login_hash, ' ')
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'special_characters' AS rule, CAST('login_hash' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE regexp_matches(login_hash, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'long_string' AS rule, CAST('login_hash' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE length(login_hash) > 50
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'edge_spaces' AS rule, CAST('server_hash' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE starts_with(server_hash, ' ') OR ends_with(server_hash, ' ')
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'special_characters' AS rule, CAST('server_hash' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE regexp_matches(server_hash, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'long_string' AS rule, CAST('server_hash' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE length(server_hash) > 50
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'edge_spaces' AS rule, CAST('symbol' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE starts_with(symbol, ' ') OR ends_with(symbol, ' ')
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'special_characters' AS rule, CAST('symbol' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE regexp_matches(symbol, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'long_string' AS rule, CAST('symbol' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE length(symbol) > 50
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'edge_spaces' AS rule, CAST('volume' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE starts_with(volume, ' ') OR ends_with(volume, ' ')
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'special_characters' AS rule, CAST('volume' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE regexp_matches(volume, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'long_string' AS rule, CAST('volume' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE length(volume) > 50
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'edge_spaces' AS rule, CAST('contractsize' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE starts_with(contractsize, ' ') OR ends_with(contractsize, ' ')
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'special_characters' AS rule, CAST('contractsize' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE regexp_matches(contractsize, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'long_string' AS rule, CAST('contractsize' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE length(contractsize) > 50
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'edge_spaces' AS rule, CAST('open_time' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE starts_with(open_time, ' ') OR ends_with(open_time, ' ')
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'special_characters' AS rule, CAST('open_time' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE regexp_matches(open_time, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'long_string' AS rule, CAST('open_time' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE length(open_time) > 50
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'edge_spaces' AS rule, CAST('close_time' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE starts_with(close_time, ' ') OR ends_with(close_time, ' ')
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'special_characters' AS rule, CAST('close_time' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE regexp_matches(close_time, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'long_string' AS rule, CAST('close_time' AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE length(close_time) > 50
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'open_after_close' AS rule, CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE (CASE WHEN regexp_full_match(open_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN TRY_CAST(open_time AS TIMESTAMP) END) > (CASE WHEN regexp_full_match(close_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN TRY_CAST(close_time AS TIMESTAMP) END)
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'missing_value' AS rule, CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS INTEGER) AS holding_days
FROM trade_feed WHERE file_name IS NULL OR line_no IS NULL OR trade_id IS NULL OR login_hash IS NULL OR server_hash IS NULL OR symbol IS NULL OR volume IS NULL OR contractsize IS NULL OR (CASE WHEN regexp_full_match(open_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN TRY_CAST(open_time AS TIMESTAMP) END) IS NULL OR (CASE WHEN regexp_full_match(close_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN TRY_CAST(close_time AS TIMESTAMP) END) IS NULL OR received_at IS NULL
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'long_holding' AS rule, CAST(NULL AS VARCHAR) AS column_name, CAST(floor((epoch_us((CASE WHEN regexp_full_match(close_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN TRY_CAST(close_time AS TIMESTAMP) END)) - epoch_us((CASE WHEN regexp_full_match(open_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN TRY_CAST(open_time AS TIMESTAMP) END))) / 86400000000.0) AS INTEGER) AS holding_days
FROM trade_feed WHERE floor((epoch_us((CASE WHEN regexp_full_match(close_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN TRY_CAST(close_time AS TIMESTAMP) END)) - epoch_us((CASE WHEN regexp_full_match(open_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN TRY_CAST(open_time AS TIMESTAMP) END))) / 86400000000.0) > 365
UNION ALL
SELECT file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at, 'duplicate_row', CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER) AS holding_days
FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at) AS copy_no FROM trade_feed)
WHERE copy_no > 1
