WITH ${items},
wide AS (
    SELECT *, year(order_purchase_timestamp)::INT AS purchase_year
    FROM items
    LEFT JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    LEFT JOIN shop_customers USING (customer_id)
    LEFT JOIN products USING (product_id)
)
SELECT grouping(purchase_year, customer_state, product_category_name)::INT AS level,
       purchase_year, customer_state, product_category_name, count(*) AS n_items,
       count(DISTINCT order_id) AS n_orders, count(DISTINCT customer_unique_id) AS n_buyers,
       coalesce(sum(price), 0)::DOUBLE AS revenue
FROM wide
GROUP BY CUBE (purchase_year, customer_state, product_category_name)
HAVING n_items > 0
