WITH ${clean_landed},
shipments AS (
    SELECT order_id, seller_id, sum(price) AS price, sum(freight_value) AS freight_value
    FROM clean_items GROUP BY ALL
)
SELECT carrier, seller_id, count(*) AS n_shipments, coalesce(sum(price), 0)::DOUBLE AS revenue,
       coalesce(sum(freight_value), 0)::DOUBLE AS freight, count(lead_days) AS n_valid,
       count(*) FILTER (is_late) AS n_late, avg(lead_days) AS mean_lead_days
FROM shipments JOIN clean_orders USING (order_id)
GROUP BY ALL
