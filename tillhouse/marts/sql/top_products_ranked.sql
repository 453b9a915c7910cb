-- The ten best-selling products.
SELECT (row_number() OVER (ORDER BY total_revenue DESC, stock_code))::INT AS product_rank,
       stock_code, description, total_quantity_sold, total_revenue, avg_selling_price, order_count AS times_ordered
FROM {{mart_top_products}}
QUALIFY product_rank <= 10
