WITH ${items},
bills AS (
    SELECT order_id, count(*) AS n_items, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS billed
    FROM items GROUP BY ALL
), payments AS (
    SELECT order_id, count(*) AS n_payments, sum(payment_value) AS paid,
           first(payment_type ORDER BY payment_value DESC NULLS LAST, payment_sequential) AS main_payment_type
    FROM (SELECT DISTINCT * FROM order_payments) GROUP BY ALL
), reviews AS (
    SELECT order_id, count(*) AS n_reviews, avg(review_score) AS mean_score
    FROM (SELECT DISTINCT * FROM order_reviews) WHERE review_score BETWEEN 1 AND 5 GROUP BY ALL
)
SELECT order_id, customer_unique_id, customer_state, coalesce(n_items, 0) AS n_items,
       coalesce(billed, 0)::DOUBLE AS billed, coalesce(n_payments, 0) AS n_payments,
       coalesce(paid, 0)::DOUBLE AS paid, main_payment_type, coalesce(n_reviews, 0) AS n_reviews, mean_score
FROM (SELECT DISTINCT * FROM shop_orders)
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN bills USING (order_id)
LEFT JOIN payments USING (order_id)
LEFT JOIN reviews USING (order_id)
