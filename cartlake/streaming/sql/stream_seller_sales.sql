WITH ${items}
SELECT seller_id, date_trunc('week', landed_at)::DATE AS week_start, seller_state, count(*) AS n_items,
       coalesce(sum(price), 0)::DOUBLE AS revenue, coalesce(sum(product_weight_g), 0)::BIGINT AS weight_g
FROM items LEFT JOIN sellers USING (seller_id) LEFT JOIN products USING (product_id)
GROUP BY ALL
