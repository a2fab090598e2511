WITH ${items}
SELECT order_id, order_status, count(order_item_id) AS n_items, count(DISTINCT product_id) AS n_products,
       count(DISTINCT seller_id) AS n_sellers, coalesce(sum(price), 0)::DOUBLE AS item_value,
       coalesce(sum(freight_value), 0)::DOUBLE AS freight
FROM (SELECT DISTINCT * FROM shop_orders) LEFT JOIN items USING (order_id)
GROUP BY ALL
