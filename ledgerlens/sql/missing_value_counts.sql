-- Missing values per table and column, only columns that have any.
SELECT * FROM (
SELECT 'trades' AS table_name, 'trade_id' AS column_name, count(*) AS n_missing FROM trades WHERE trade_id IS NULL
UNION ALL
SELECT 'trades' AS table_name, 'login_hash' AS column_name, count(*) AS n_missing FROM trades WHERE login_hash IS NULL
UNION ALL
SELECT 'trades' AS table_name, 'server_hash' AS column_name, count(*) AS n_missing FROM trades WHERE server_hash IS NULL
UNION ALL
SELECT 'trades' AS table_name, 'symbol' AS column_name, count(*) AS n_missing FROM trades WHERE symbol IS NULL
UNION ALL
SELECT 'trades' AS table_name, 'volume' AS column_name, count(*) AS n_missing FROM trades WHERE (volume IS NULL OR isnan(volume))
UNION ALL
SELECT 'trades' AS table_name, 'contractsize' AS column_name, count(*) AS n_missing FROM trades WHERE (contractsize IS NULL OR isnan(contractsize))
UNION ALL
SELECT 'trades' AS table_name, 'open_time' AS column_name, count(*) AS n_missing FROM trades WHERE open_time IS NULL
UNION ALL
SELECT 'trades' AS table_name, 'close_time' AS column_name, count(*) AS n_missing FROM trades WHERE close_time IS NULL
UNION ALL
SELECT 'users' AS table_name, 'login_hash' AS column_name, count(*) AS n_missing FROM users WHERE login_hash IS NULL
UNION ALL
SELECT 'users' AS table_name, 'server_hash' AS column_name, count(*) AS n_missing FROM users WHERE server_hash IS NULL
UNION ALL
SELECT 'users' AS table_name, 'currency' AS column_name, count(*) AS n_missing FROM users WHERE currency IS NULL
UNION ALL
SELECT 'users' AS table_name, 'enable' AS column_name, count(*) AS n_missing FROM users WHERE enable IS NULL
UNION ALL
SELECT 'trade_feed' AS table_name, 'file_name' AS column_name, count(*) AS n_missing FROM trade_feed WHERE file_name IS NULL
UNION ALL
SELECT 'trade_feed' AS table_name, 'line_no' AS column_name, count(*) AS n_missing FROM trade_feed WHERE line_no IS NULL
UNION ALL
SELECT 'trade_feed' AS table_name, 'trade_id' AS column_name, count(*) AS n_missing FROM trade_feed WHERE trade_id IS NULL
UNION ALL
SELECT 'trade_feed' AS table_name, 'login_hash' AS column_name, count(*) AS n_missing FROM trade_feed WHERE login_hash IS NULL
UNION ALL
SELECT 'trade_feed' AS table_name, 'server_hash' AS column_name, count(*) AS n_missing FROM trade_feed WHERE server_hash IS NULL
UNION ALL
SELECT 'trade_feed' AS table_name, 'symbol' AS column_name, count(*) AS n_missing FROM trade_feed WHERE symbol IS NULL
UNION ALL
SELECT 'trade_feed' AS table_name, 'volume' AS column_name, count(*) AS n_missing FROM trade_feed WHERE volume IS NULL
UNION ALL
SELECT 'trade_feed' AS table_name, 'contractsize' AS column_name, count(*) AS n_missing FROM trade_feed WHERE contractsize IS NULL
UNION ALL
SELECT 'trade_feed' AS table_name, 'open_time' AS column_name, count(*) AS n_missing FROM trade_feed WHERE (CASE WHEN regexp_full_match(open_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN TRY_CAST(open_time AS TIMESTAMP) END) IS NULL
UNION ALL
SELECT 'trade_feed' AS table_name, 'close_time' AS column_name, count(*) AS n_missing FROM trade_feed WHERE (CASE WHEN regexp_full_match(close_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN TRY_CAST(close_time AS TIMESTAMP) END) IS NULL
UNION ALL
SELECT 'trade_feed' AS table_name, 'received_at' AS column_name, count(*) AS n_missing FROM trade_feed WHERE received_at IS NULL
UNION ALL
SELECT 'product_sales' AS table_name, 'id' AS column_name, count(*) AS n_missing FROM product_sales WHERE id IS NULL
UNION ALL
SELECT 'product_sales' AS table_name, 'product' AS column_name, count(*) AS n_missing FROM product_sales WHERE product IS NULL
UNION ALL
SELECT 'product_sales' AS table_name, 'price' AS column_name, count(*) AS n_missing FROM product_sales WHERE price IS NULL
UNION ALL
SELECT 'product_sales' AS table_name, 'quantity' AS column_name, count(*) AS n_missing FROM product_sales WHERE quantity IS NULL
UNION ALL
SELECT 'product_sales' AS table_name, 'sale_date' AS column_name, count(*) AS n_missing FROM product_sales WHERE sale_date IS NULL
UNION ALL
SELECT 'product_catalog' AS table_name, 'product' AS column_name, count(*) AS n_missing FROM product_catalog WHERE product IS NULL
UNION ALL
SELECT 'product_catalog' AS table_name, 'category' AS column_name, count(*) AS n_missing FROM product_catalog WHERE category IS NULL
UNION ALL
SELECT 'product_catalog' AS table_name, 'list_price' AS column_name, count(*) AS n_missing FROM product_catalog WHERE list_price IS NULL
) WHERE n_missing > 0
