WITH ${items},
${judged_orders}
SELECT purchase_month, product_category_name, count(DISTINCT order_id) AS n_orders, count(*) AS n_items,
       coalesce(sum(price), 0)::DOUBLE AS revenue, revenue / n_orders AS revenue_per_order
FROM items LEFT JOIN judged_orders USING (order_id) LEFT JOIN products USING (product_id)
GROUP BY purchase_month, product_category_name
