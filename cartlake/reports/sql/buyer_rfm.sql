WITH ${items},
buyers AS (
    SELECT customer_unique_id, max(order_purchase_timestamp::DATE) AS last_date,
           count(DISTINCT order_id) AS n_orders, coalesce(sum(price), 0) AS spent
    FROM (SELECT DISTINCT * FROM shop_orders) JOIN shop_customers USING (customer_id)
    LEFT JOIN items USING (order_id)
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT customer_unique_id, (max(last_date) OVER () - last_date)::INT AS recency_days, n_orders,
       spent::DOUBLE AS spend,
       (1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
