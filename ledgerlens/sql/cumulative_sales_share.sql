-- Cumulative share of all revenue, products from the highest revenue down, ties by product.
WITH revenue AS (
  SELECT product, CAST(sum(price * quantity) AS DECIMAL(38,2)) AS total_revenue
  FROM product_sales GROUP BY product)
SELECT product, total_revenue,
       CASE WHEN sum(total_revenue) OVER () = 0 THEN NULL
            ELSE CAST(sum(total_revenue) OVER (
                   ORDER BY total_revenue DESC NULLS LAST, product ASC NULLS LAST
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
                 / CAST(sum(total_revenue) OVER () AS DOUBLE) END AS cumulative_share
FROM revenue
