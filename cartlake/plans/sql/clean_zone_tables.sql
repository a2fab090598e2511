WITH judged AS (
    SELECT 'shop_orders' AS table_name, order_id, '' AS rest_of_key,
           customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL AS is_sound
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', order_id, order_item_id::VARCHAR, coalesce(price >= 0, false) FROM order_items
    UNION ALL
    SELECT 'order_payments', order_id, payment_sequential::VARCHAR, coalesce(payment_value >= 0, false)
    FROM order_payments
    UNION ALL
    SELECT 'order_reviews', order_id, review_id, coalesce(review_score BETWEEN 1 AND 5, false)
    FROM order_reviews
), distinct_rows AS (
    SELECT table_name, order_id, is_sound, count(*) AS copies,
           order_id IN (SELECT order_id FROM judged WHERE table_name = 'shop_orders' AND is_sound) AS has_order
    FROM judged
    GROUP BY table_name, order_id, rest_of_key, is_sound
)
SELECT table_name, sum(copies)::BIGINT AS n_input, sum(copies - 1)::BIGINT AS n_duplicates,
       count(*) FILTER (NOT is_sound) AS n_invalid,
       count(*) FILTER (is_sound AND NOT has_order) AS n_orphaned,
       count(*) FILTER (is_sound AND has_order) AS n_clean,
       count(DISTINCT order_id) FILTER (is_sound AND has_order) AS n_orders
FROM distinct_rows
GROUP BY ALL
