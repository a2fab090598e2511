WITH shipments AS (
    SELECT order_id, seller_id, order_delivered_carrier_date AS handover, min(shipping_limit_date) AS deadline
    FROM order_items JOIN shop_orders USING (order_id)
    GROUP BY ALL
), days AS (
    SELECT seller_id, handover::DATE AS handover_date, count(*) AS n_shipments,
           count(*) FILTER (handover > deadline) AS n_missed
    FROM shipments
    WHERE seller_id IS NOT NULL AND handover IS NOT NULL AND deadline IS NOT NULL
    GROUP BY ALL
)
SELECT d.seller_id, d.handover_date, d.n_shipments, d.n_missed,
       sum(e.n_shipments)::BIGINT AS n_shipments_30d, sum(e.n_missed)::BIGINT AS n_missed_30d,
       sum(e.n_missed) / sum(e.n_shipments) AS missed_rate_30d
FROM days d JOIN days e ON e.seller_id = d.seller_id AND d.handover_date - e.handover_date BETWEEN 0 AND 29
GROUP BY ALL
