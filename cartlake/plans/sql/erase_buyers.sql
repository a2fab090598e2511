WITH requested AS (SELECT customer_id FROM customer_updates WHERE change_type = 'delete'),
erased AS (
    FROM requested
    UNION
    SELECT customer_id FROM shop_customers
    WHERE customer_unique_id IN (SELECT customer_unique_id FROM shop_customers SEMI JOIN requested USING (customer_id))
), erased_reviews AS (
    SELECT review_id FROM order_reviews JOIN shop_orders USING (order_id) JOIN erased USING (customer_id)
), judged (table_name, time, is_personal, is_hit, is_removable) AS (
    SELECT 'shop_customers', NULL, true, customer_id IN (FROM erased), true FROM shop_customers
    UNION ALL
    SELECT 'shop_orders', order_purchase_timestamp, customer_id IS NOT NULL, customer_id IN (FROM erased), false
    FROM (SELECT DISTINCT * FROM shop_orders)
    UNION ALL
    SELECT 'order_reviews', review_creation_date, coalesce(review_comment_title, review_comment_message) IS NOT NULL,
           review_id IN (FROM erased_reviews), false
    FROM (SELECT DISTINCT * FROM order_reviews)
)
SELECT table_name, date_trunc('month', time)::DATE AS month, count(*) AS n_before,
       count(*) FILTER (is_personal AND is_hit) AS n_changed,
       count(*) FILTER (NOT (is_removable AND is_hit)) AS n_after,
       count(*) FILTER (is_personal AND NOT is_hit) AS n_personal
FROM judged
GROUP BY ALL
