-- Sale-line revenue statistics per catalog category.
SELECT c.category, count(*) AS n_lines,
       CAST(sum(s.price * s.quantity) AS DOUBLE) AS total_revenue,
       CAST(avg(s.price * s.quantity) AS DOUBLE) AS mean_revenue,
       CAST(min(s.price * s.quantity) AS DOUBLE) AS min_revenue,
       CAST(max(s.price * s.quantity) AS DOUBLE) AS max_revenue,
       stddev_samp(CAST(s.price * s.quantity AS DOUBLE)) AS stddev_revenue
FROM product_sales s JOIN product_catalog c ON s.product = c.product
WHERE s.price * s.quantity IS NOT NULL
GROUP BY c.category
