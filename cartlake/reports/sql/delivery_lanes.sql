WITH ${judged_orders},
shipments AS (
    SELECT seller_state, customer_state, carrier, lead_days,
           count(*) OVER (lane ORDER BY lead_days) * 10 >= count(*) OVER lane * 9 AS covers
    FROM (SELECT DISTINCT order_id, seller_id FROM order_items)
    JOIN judged_orders USING (order_id) JOIN shop_customers USING (customer_id) JOIN sellers USING (seller_id)
    WHERE is_valid AND seller_state IS NOT NULL AND customer_state IS NOT NULL AND carrier IS NOT NULL
    WINDOW lane AS (PARTITION BY seller_state, customer_state, carrier)
), lanes AS (
    SELECT seller_state, customer_state, carrier, count(*) AS n_shipments, avg(lead_days) AS mean_lead_days,
           (min(lead_days) FILTER (covers))::INT AS p90_lead_days
    FROM shipments GROUP BY ALL
)
SELECT *, (row_number() OVER (
    PARTITION BY seller_state, customer_state ORDER BY p90_lead_days, n_shipments DESC, carrier))::INT AS lane_position
FROM lanes
