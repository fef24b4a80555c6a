-- Total revenue per product.
WITH revenue AS (
  SELECT product, CAST(sum(price * quantity) AS DECIMAL(38,2)) AS total_revenue
  FROM product_sales GROUP BY product)
SELECT product, total_revenue FROM revenue
