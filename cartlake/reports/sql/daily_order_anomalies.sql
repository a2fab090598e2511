WITH placed AS (
    SELECT DISTINCT order_id, customer_state, order_purchase_timestamp::DATE AS order_date
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE order_date IS NOT NULL AND customer_state IS NOT NULL
), days AS (
    SELECT customer_state, order_date, count(order_id) AS n_orders
    FROM (SELECT customer_state,
                 unnest(generate_series(DATE '2021-01-01', DATE '2022-12-31', INTERVAL 1 DAY))::DATE AS order_date
          FROM (SELECT DISTINCT customer_state FROM placed))
    LEFT JOIN placed USING (customer_state, order_date)
    GROUP BY ALL
)
SELECT *, avg(n_orders) OVER baseline AS baseline_mean, stddev_pop(n_orders) OVER baseline AS baseline_sd,
       CASE WHEN min(n_orders) OVER baseline < max(n_orders) OVER baseline
            THEN (n_orders - baseline_mean) / baseline_sd END AS z_score
FROM days
WINDOW baseline AS (PARTITION BY customer_state ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY order_date >= '2021-01-29'
