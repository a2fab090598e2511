WITH moments AS (
    SELECT customer_unique_id, customer_zip_code_prefix, order_purchase_timestamp AS bought,
           count(DISTINCT order_id) AS n
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE bought IS NOT NULL AND customer_unique_id IS NOT NULL AND customer_zip_code_prefix IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT *, bought > lag(bought) OVER address + INTERVAL 6 HOUR AS after_gap
    FROM moments
    WINDOW address AS (PARTITION BY customer_unique_id, customer_zip_code_prefix ORDER BY bought)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER address AS bundle
    FROM gaps
    WINDOW address AS (PARTITION BY customer_unique_id, customer_zip_code_prefix ORDER BY bought)
)
SELECT customer_unique_id, customer_zip_code_prefix, min(bought) AS first_purchase,
       max(bought) AS last_purchase, sum(n)::BIGINT AS n_orders
FROM numbered
GROUP BY customer_unique_id, customer_zip_code_prefix, bundle
HAVING n_orders >= 2
