WITH ${items},
checked AS (
    SELECT date_trunc('month', landed_at)::DATE AS load_month,
           price >= 0 AND order_id IN (SELECT order_id FROM shop_orders)
                      AND seller_id IN (SELECT seller_id FROM sellers)
                      AND product_id IN (SELECT product_id FROM products) AS is_sound
    FROM items
)
SELECT load_month, count(*) AS n_items, count(*) FILTER (is_sound IS NOT TRUE) AS n_faulty,
       CASE WHEN n_faulty > 0.03 * n_items THEN 'held' ELSE 'published' END AS verdict,
       CASE WHEN verdict = 'held' THEN 0 ELSE n_items END AS n_visible
FROM checked
GROUP BY load_month
