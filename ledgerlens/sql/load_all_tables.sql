-- Row and column counts of the five source tables.
SELECT 'product_catalog' AS table_name, count(*) AS n_rows, 3 AS n_columns FROM product_catalog
UNION ALL SELECT 'product_sales', count(*), 5 FROM product_sales
UNION ALL SELECT 'trade_feed', count(*), 11 FROM trade_feed
UNION ALL SELECT 'trades', count(*), 8 FROM trades
UNION ALL SELECT 'users', count(*), 4 FROM users
