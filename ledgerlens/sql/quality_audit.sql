-- The audit's findings: integrity counts both ways plus every rule count.
SELECT table_name, rule, column_name, severity, n_rows,
       printf(CASE rule WHEN 'edge_spaces' THEN '%s: %d values start or end with a space' WHEN 'special_characters' THEN '%s: %d values have punctuation' WHEN 'long_string' THEN '%s: %d values are longer than 50 characters' WHEN 'out_of_range' THEN '%s: %d values are out of range' WHEN 'missing_value' THEN '%s: %d values are missing' WHEN 'nonpositive_volume' THEN '%s: %d trades have a contract size but no positive volume' WHEN 'open_after_close' THEN '%s: %d trades close before they open' WHEN 'long_holding' THEN '%s: %d trades were held for over 365 days' WHEN 'duplicate_row' THEN '%s: %d rows repeat another row' WHEN 'orphan_trade' THEN '%s: %d trades belong to no known account' WHEN 'user_without_trade' THEN '%s: %d accounts never traded' END, coalesce(column_name, table_name), n_rows) AS message
FROM (
SELECT 'trades' AS table_name, 'orphan_trade' AS rule, CAST(NULL AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows
FROM trades t WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.login_hash IS NOT DISTINCT FROM t.login_hash AND u.server_hash IS NOT DISTINCT FROM t.server_hash)
HAVING count(*) > 0
UNION ALL
SELECT 'users', 'user_without_trade', CAST(NULL AS VARCHAR), 'issue', count(*)
FROM users u WHERE NOT EXISTS (SELECT 1 FROM trades t WHERE u.login_hash IS NOT DISTINCT FROM t.login_hash AND u.server_hash IS NOT DISTINCT FROM t.server_hash)
HAVING count(*) > 0
UNION ALL
SELECT table_name, rule, column_name, severity, n_rows FROM (
SELECT 'trades' AS table_name, 'edge_spaces' AS rule, CAST('login_hash' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trades WHERE starts_with(login_hash, ' ') OR ends_with(login_hash, ' ')
UNION ALL
SELECT 'trades' AS table_name, 'special_characters' AS rule, CAST('login_hash' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trades WHERE regexp_matches(login_hash, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT 'trades' AS table_name, 'long_string' AS rule, CAST('login_hash' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trades WHERE length(login_hash) > 50
UNION ALL
SELECT 'trades' AS table_name, 'edge_spaces' AS rule, CAST('server_hash' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trades WHERE starts_with(server_hash, ' ') OR ends_with(server_hash, ' ')
UNION ALL
SELECT 'trades' AS table_name, 'special_characters' AS rule, CAST('server_hash' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trades WHERE regexp_matches(server_hash, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT 'trades' AS table_name, 'long_string' AS rule, CAST('server_hash' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trades WHERE length(server_hash) > 50
UNION ALL
SELECT 'trades' AS table_name, 'edge_spaces' AS rule, CAST('symbol' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trades WHERE starts_with(symbol, ' ') OR ends_with(symbol, ' ')
UNION ALL
SELECT 'trades' AS table_name, 'special_characters' AS rule, CAST('symbol' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trades WHERE regexp_matches(symbol, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT 'trades' AS table_name, 'long_string' AS rule, CAST('symbol' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trades WHERE length(symbol) > 50
UNION ALL
SELECT 'trades' AS table_name, 'out_of_range' AS rule, CAST('volume' AS VARCHAR) AS column_name, 'warning' AS severity, count(*) AS n_rows FROM trades WHERE (CASE WHEN isnan(CAST(volume AS DOUBLE)) THEN NULL ELSE volume END) < 0 OR (CASE WHEN isnan(CAST(volume AS DOUBLE)) THEN NULL ELSE volume END) > 99999999
UNION ALL
SELECT 'trades' AS table_name, 'out_of_range' AS rule, CAST('contractsize' AS VARCHAR) AS column_name, 'warning' AS severity, count(*) AS n_rows FROM trades WHERE (CASE WHEN isnan(CAST(contractsize AS DOUBLE)) THEN NULL ELSE contractsize END) < 0 OR (CASE WHEN isnan(CAST(contractsize AS DOUBLE)) THEN NULL ELSE contractsize END) > 99999999
UNION ALL
SELECT 'trades' AS table_name, 'nonpositive_volume' AS rule, CAST(NULL AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trades WHERE volume <= 0 AND contractsize > 0 AND NOT isnan(volume) AND NOT isnan(contractsize)
UNION ALL
SELECT 'trades' AS table_name, 'open_after_close' AS rule, CAST(NULL AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trades WHERE open_time > close_time
UNION ALL
SELECT 'trades' AS table_name, 'missing_value' AS rule, CAST('trade_id' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trades WHERE trade_id IS NULL
UNION ALL
SELECT 'trades' AS table_name, 'missing_value' AS rule, CAST('login_hash' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trades WHERE login_hash IS NULL
UNION ALL
SELECT 'trades' AS table_name, 'missing_value' AS rule, CAST('server_hash' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trades WHERE server_hash IS NULL
UNION ALL
SELECT 'trades' AS table_name, 'missing_value' AS rule, CAST('symbol' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trades WHERE symbol IS NULL
UNION ALL
SELECT 'trades' AS table_name, 'missing_value' AS rule, CAST('volume' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trades WHERE (volume IS NULL OR isnan(volume))
UNION ALL
SELECT 'trades' AS table_name, 'missing_value' AS rule, CAST('contractsize' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trades WHERE (contractsize IS NULL OR isnan(contractsize))
UNION ALL
SELECT 'trades' AS table_name, 'missing_value' AS rule, CAST('open_time' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trades WHERE open_time IS NULL
UNION ALL
SELECT 'trades' AS table_name, 'missing_value' AS rule, CAST('close_time' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trades WHERE close_time IS NULL
UNION ALL
SELECT 'trades' AS table_name, 'long_holding' AS rule, CAST(NULL AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trades WHERE floor((epoch_us(close_time) - epoch_us(open_time)) / 86400000000.0) > 365
UNION ALL
SELECT 'trades', 'duplicate_row', CAST(NULL AS VARCHAR), 'issue', count(*) FROM (SELECT row_number() OVER (PARTITION BY trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time) AS copy_no FROM trades) WHERE copy_no > 1
UNION ALL
SELECT 'users' AS table_name, 'edge_spaces' AS rule, CAST('login_hash' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM users WHERE starts_with(login_hash, ' ') OR ends_with(login_hash, ' ')
UNION ALL
SELECT 'users' AS table_name, 'special_characters' AS rule, CAST('login_hash' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM users WHERE regexp_matches(login_hash, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT 'users' AS table_name, 'long_string' AS rule, CAST('login_hash' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM users WHERE length(login_hash) > 50
UNION ALL
SELECT 'users' AS table_name, 'edge_spaces' AS rule, CAST('server_hash' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM users WHERE starts_with(server_hash, ' ') OR ends_with(server_hash, ' ')
UNION ALL
SELECT 'users' AS table_name, 'special_characters' AS rule, CAST('server_hash' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM users WHERE regexp_matches(server_hash, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT 'users' AS table_name, 'long_string' AS rule, CAST('server_hash' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM users WHERE length(server_hash) > 50
UNION ALL
SELECT 'users' AS table_name, 'edge_spaces' AS rule, CAST('currency' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM users WHERE starts_with(currency, ' ') OR ends_with(currency, ' ')
UNION ALL
SELECT 'users' AS table_name, 'special_characters' AS rule, CAST('currency' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM users WHERE regexp_matches(currency, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT 'users' AS table_name, 'long_string' AS rule, CAST('currency' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM users WHERE length(currency) > 50
UNION ALL
SELECT 'users' AS table_name, 'out_of_range' AS rule, CAST('enable' AS VARCHAR) AS column_name, 'warning' AS severity, count(*) AS n_rows FROM users WHERE enable < 0 OR enable > 99999999
UNION ALL
SELECT 'users' AS table_name, 'missing_value' AS rule, CAST('login_hash' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM users WHERE login_hash IS NULL
UNION ALL
SELECT 'users' AS table_name, 'missing_value' AS rule, CAST('server_hash' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM users WHERE server_hash IS NULL
UNION ALL
SELECT 'users' AS table_name, 'missing_value' AS rule, CAST('currency' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM users WHERE currency IS NULL
UNION ALL
SELECT 'users' AS table_name, 'missing_value' AS rule, CAST('enable' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM users WHERE enable IS NULL
UNION ALL
SELECT 'users', 'duplicate_row', CAST(NULL AS VARCHAR), 'issue', count(*) FROM (SELECT row_number() OVER (PARTITION BY login_hash, server_hash, currency, enable) AS copy_no FROM users) WHERE copy_no > 1
UNION ALL
SELECT 'trade_feed' AS table_name, 'edge_spaces' AS rule, CAST('file_name' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE starts_with(file_name, ' ') OR ends_with(file_name, ' ')
UNION ALL
SELECT 'trade_feed' AS table_name, 'special_characters' AS rule, CAST('file_name' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE regexp_matches(file_name, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT 'trade_feed' AS table_name, 'long_string' AS rule, CAST('file_name' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE length(file_name) > 50
UNION ALL
SELECT 'trade_feed' AS table_name, 'edge_spaces' AS rule, CAST('trade_id' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE starts_with(trade_id, ' ') OR ends_with(trade_id, ' ')
UNION ALL
SELECT 'trade_feed' AS table_name, 'special_characters' AS rule, CAST('trade_id' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE regexp_matches(trade_id, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT 'trade_feed' AS table_name, 'long_string' AS rule, CAST('trade_id' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE length(trade_id) > 50
UNION ALL
SELECT 'trade_feed' AS table_name, 'edge_spaces' AS rule, CAST('login_hash' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE starts_with(login_hash, ' ') OR ends_with(login_hash, ' ')
UNION ALL
SELECT 'trade_feed' AS table_name, 'special_characters' AS rule, CAST('login_hash' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE regexp_matches(login_hash, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT 'trade_feed' AS table_name, 'long_string' AS rule, CAST('login_hash' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE length(login_hash) > 50
UNION ALL
SELECT 'trade_feed' AS table_name, 'edge_spaces' AS rule, CAST('server_hash' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE starts_with(server_hash, ' ') OR ends_with(server_hash, ' ')
UNION ALL
SELECT 'trade_feed' AS table_name, 'special_characters' AS rule, CAST('server_hash' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE regexp_matches(server_hash, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT 'trade_feed' AS table_name, 'long_string' AS rule, CAST('server_hash' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE length(server_hash) > 50
UNION ALL
SELECT 'trade_feed' AS table_name, 'edge_spaces' AS rule, CAST('symbol' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE starts_with(symbol, ' ') OR ends_with(symbol, ' ')
UNION ALL
SELECT 'trade_feed' AS table_name, 'special_characters' AS rule, CAST('symbol' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE regexp_matches(symbol, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT 'trade_feed' AS table_name, 'long_string' AS rule, CAST('symbol' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE length(symbol) > 50
UNION ALL
SELECT 'trade_feed' AS table_name, 'edge_spaces' AS rule, CAST('volume' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE starts_with(volume, ' ') OR ends_with(volume, ' ')
UNION ALL
SELECT 'trade_feed' AS table_name, 'special_characters' AS rule, CAST('volume' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE regexp_matches(volume, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT 'trade_feed' AS table_name, 'long_string' AS rule, CAST('volume' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE length(volume) > 50
UNION ALL
SELECT 'trade_feed' AS table_name, 'edge_spaces' AS rule, CAST('contractsize' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE starts_with(contractsize, ' ') OR ends_with(contractsize, ' ')
UNION ALL
SELECT 'trade_feed' AS table_name, 'special_characters' AS rule, CAST('contractsize' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE regexp_matches(contractsize, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT 'trade_feed' AS table_name, 'long_string' AS rule, CAST('contractsize' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE length(contractsize) > 50
UNION ALL
SELECT 'trade_feed' AS table_name, 'edge_spaces' AS rule, CAST('open_time' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE starts_with(open_time, ' ') OR ends_with(open_time, ' ')
UNION ALL
SELECT 'trade_feed' AS table_name, 'special_characters' AS rule, CAST('open_time' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE regexp_matches(open_time, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT 'trade_feed' AS table_name, 'long_string' AS rule, CAST('open_time' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE length(open_time) > 50
UNION ALL
SELECT 'trade_feed' AS table_name, 'edge_spaces' AS rule, CAST('close_time' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE starts_with(close_time, ' ') OR ends_with(close_time, ' ')
UNION ALL
SELECT 'trade_feed' AS table_name, 'special_characters' AS rule, CAST('close_time' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE regexp_matches(close_time, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT 'trade_feed' AS table_name, 'long_string' AS rule, CAST('close_time' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE length(close_time) > 50
UNION ALL
SELECT 'trade_feed' AS table_name, 'out_of_range' AS rule, CAST('line_no' AS VARCHAR) AS column_name, 'warning' AS severity, count(*) AS n_rows FROM trade_feed WHERE line_no < 0 OR line_no > 99999999
UNION ALL
SELECT 'trade_feed' AS table_name, 'open_after_close' AS rule, CAST(NULL AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE (CASE WHEN regexp_full_match(open_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN TRY_CAST(open_time AS TIMESTAMP) END) > (CASE WHEN regexp_full_match(close_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN TRY_CAST(close_time AS TIMESTAMP) END)
UNION ALL
SELECT 'trade_feed' AS table_name, 'missing_value' AS rule, CAST('file_name' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE file_name IS NULL
UNION ALL
SELECT 'trade_feed' AS table_name, 'missing_value' AS rule, CAST('line_no' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE line_no IS NULL
UNION ALL
SELECT 'trade_feed' AS table_name, 'missing_value' AS rule, CAST('trade_id' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE trade_id IS NULL
UNION ALL
SELECT 'trade_feed' AS table_name, 'missing_value' AS rule, CAST('login_hash' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE login_hash IS NULL
UNION ALL
SELECT 'trade_feed' AS table_name, 'missing_value' AS rule, CAST('server_hash' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE server_hash IS NULL
UNION ALL
SELECT 'trade_feed' AS table_name, 'missing_value' AS rule, CAST('symbol' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE symbol IS NULL
UNION ALL
SELECT 'trade_feed' AS table_name, 'missing_value' AS rule, CAST('volume' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE volume IS NULL
UNION ALL
SELECT 'trade_feed' AS table_name, 'missing_value' AS rule, CAST('contractsize' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE contractsize IS NULL
UNION ALL
SELECT 'trade_feed' AS table_name, 'missing_value' AS rule, CAST('open_time' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE (CASE WHEN regexp_full_match(open_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN TRY_CAST(open_time AS TIMESTAMP) END) IS NULL
UNION ALL
SELECT 'trade_feed' AS table_name, 'missing_value' AS rule, CAST('close_time' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE (CASE WHEN regexp_full_match(close_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN TRY_CAST(close_time AS TIMESTAMP) END) IS NULL
UNION ALL
SELECT 'trade_feed' AS table_name, 'missing_value' AS rule, CAST('received_at' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE received_at IS NULL
UNION ALL
SELECT 'trade_feed' AS table_name, 'long_holding' AS rule, CAST(NULL AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM trade_feed WHERE floor((epoch_us((CASE WHEN regexp_full_match(close_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN TRY_CAST(close_time AS TIMESTAMP) END)) - epoch_us((CASE WHEN regexp_full_match(open_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN TRY_CAST(open_time AS TIMESTAMP) END))) / 86400000000.0) > 365
UNION ALL
SELECT 'trade_feed', 'duplicate_row', CAST(NULL AS VARCHAR), 'issue', count(*) FROM (SELECT row_number() OVER (PARTITION BY file_name, line_no, trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time, received_at) AS copy_no FROM trade_feed) WHERE copy_no > 1
UNION ALL
SELECT 'product_sales' AS table_name, 'edge_spaces' AS rule, CAST('product' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM product_sales WHERE starts_with(product, ' ') OR ends_with(product, ' ')
UNION ALL
SELECT 'product_sales' AS table_name, 'special_characters' AS rule, CAST('product' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM product_sales WHERE regexp_matches(product, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT 'product_sales' AS table_name, 'long_string' AS rule, CAST('product' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM product_sales WHERE length(product) > 50
UNION ALL
SELECT 'product_sales' AS table_name, 'out_of_range' AS rule, CAST('price' AS VARCHAR) AS column_name, 'warning' AS severity, count(*) AS n_rows FROM product_sales WHERE price < 0 OR price > 99999999
UNION ALL
SELECT 'product_sales' AS table_name, 'out_of_range' AS rule, CAST('quantity' AS VARCHAR) AS column_name, 'warning' AS severity, count(*) AS n_rows FROM product_sales WHERE quantity < 0 OR quantity > 99999999
UNION ALL
SELECT 'product_sales' AS table_name, 'missing_value' AS rule, CAST('id' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM product_sales WHERE id IS NULL
UNION ALL
SELECT 'product_sales' AS table_name, 'missing_value' AS rule, CAST('product' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM product_sales WHERE product IS NULL
UNION ALL
SELECT 'product_sales' AS table_name, 'missing_value' AS rule, CAST('price' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM product_sales WHERE price IS NULL
UNION ALL
SELECT 'product_sales' AS table_name, 'missing_value' AS rule, CAST('quantity' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM product_sales WHERE quantity IS NULL
UNION ALL
SELECT 'product_sales' AS table_name, 'missing_value' AS rule, CAST('sale_date' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM product_sales WHERE sale_date IS NULL
UNION ALL
SELECT 'product_sales', 'duplicate_row', CAST(NULL AS VARCHAR), 'issue', count(*) FROM (SELECT row_number() OVER (PARTITION BY id, product, price, quantity, sale_date) AS copy_no FROM product_sales) WHERE copy_no > 1
UNION ALL
SELECT 'product_catalog' AS table_name, 'edge_spaces' AS rule, CAST('product' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM product_catalog WHERE starts_with(product, ' ') OR ends_with(product, ' ')
UNION ALL
SELECT 'product_catalog' AS table_name, 'special_characters' AS rule, CAST('product' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM product_catalog WHERE regexp_matches(product, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT 'product_catalog' AS table_name, 'long_string' AS rule, CAST('product' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM product_catalog WHERE length(product) > 50
UNION ALL
SELECT 'product_catalog' AS table_name, 'edge_spaces' AS rule, CAST('category' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM product_catalog WHERE starts_with(category, ' ') OR ends_with(category, ' ')
UNION ALL
SELECT 'product_catalog' AS table_name, 'special_characters' AS rule, CAST('category' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM product_catalog WHERE regexp_matches(category, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT 'product_catalog' AS table_name, 'long_string' AS rule, CAST('category' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM product_catalog WHERE length(category) > 50
UNION ALL
SELECT 'product_catalog' AS table_name, 'out_of_range' AS rule, CAST('list_price' AS VARCHAR) AS column_name, 'warning' AS severity, count(*) AS n_rows FROM product_catalog WHERE list_price < 0 OR list_price > 99999999
UNION ALL
SELECT 'product_catalog' AS table_name, 'missing_value' AS rule, CAST('product' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM product_catalog WHERE product IS NULL
UNION ALL
SELECT 'product_catalog' AS table_name, 'missing_value' AS rule, CAST('category' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM product_catalog WHERE category IS NULL
UNION ALL
SELECT 'product_catalog' AS table_name, 'missing_value' AS rule, CAST('list_price' AS VARCHAR) AS column_name, 'issue' AS severity, count(*) AS n_rows FROM product_catalog WHERE list_price IS NULL
UNION ALL
SELECT 'product_catalog', 'duplicate_row', CAST(NULL AS VARCHAR), 'issue', count(*) FROM (SELECT row_number() OVER (PARTITION BY product, category, list_price) AS copy_no FROM product_catalog) WHERE copy_no > 1
) WHERE n_rows > 0
)
