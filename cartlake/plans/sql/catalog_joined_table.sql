WITH ${items}
SELECT year(order_purchase_timestamp)::INT AS purchase_year, customer_state, count(*) AS n_items,
       count(DISTINCT order_id) AS n_orders, count(DISTINCT customer_unique_id) AS n_buyers,
       coalesce(sum(price), 0)::DOUBLE AS revenue, coalesce(sum(freight_value), 0)::DOUBLE AS freight
FROM items
LEFT JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
LEFT JOIN shop_customers USING (customer_id)
GROUP BY ALL
