-- Sale lines dated 2020-06-01 to 2020-09-30 inclusive.
SELECT * FROM product_sales WHERE sale_date BETWEEN DATE '2020-06-01' AND DATE '2020-09-30'
