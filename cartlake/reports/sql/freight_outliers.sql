WITH ${items},
parcels AS (
    SELECT order_id, order_item_id, customer_state, ceil(product_weight_g / 1000)::INT AS weight_kg,
           freight_value::DECIMAL(38, 2) * 100 AS cents
    FROM items
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    JOIN shop_customers USING (customer_id) JOIN products USING (product_id)
    WHERE freight_value > 0 AND product_weight_g > 0 AND customer_state IS NOT NULL
), quartiles AS (
    SELECT customer_state, weight_kg, quantile_cont(cents, 0.25) AS q1, quantile_cont(cents, 0.75) AS q3,
           count(*) AS n_peers
    FROM parcels GROUP BY ALL
)
SELECT order_id, order_item_id, customer_state, weight_kg, cents::DOUBLE / 100 AS freight_value,
       (q3 + 3 * (q3 - q1))::DOUBLE / 100 AS fence, n_peers
FROM parcels JOIN quartiles USING (customer_state, weight_kg)
WHERE n_peers >= 20 AND cents > q3 + 3 * (q3 - q1)
