-- Each column of the five tables classified from its declared type.
SELECT table_name, column_name,
       CASE WHEN data_type = 'VARCHAR' THEN 'text'
            WHEN data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT', 'FLOAT', 'DOUBLE')
                 OR data_type LIKE 'DECIMAL%' THEN 'numeric'
            ELSE 'other' END AS kind
FROM information_schema.columns
WHERE table_name IN ('trades', 'users', 'trade_feed', 'product_sales', 'product_catalog')
