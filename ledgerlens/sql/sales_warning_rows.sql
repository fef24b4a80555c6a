-- Sale lines with price or quantity below 0 or above 99,999,999, one row per failing column.
SELECT *, 'price' AS column_name FROM product_sales WHERE price < 0 OR price > 99999999
UNION ALL
SELECT *, 'quantity' FROM product_sales WHERE quantity < 0 OR quantity > 99999999
