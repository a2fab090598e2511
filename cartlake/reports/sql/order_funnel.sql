WITH ${judged_orders},
spans AS (
    SELECT purchase_month,
           epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp) AS approval,
           epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at) AS handover,
           epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date) AS delivery
    FROM judged_orders WHERE purchase_month IS NOT NULL
), steps(purchase_month, step, entered, span) AS (
    SELECT purchase_month, 'approval', true, approval FROM spans
    UNION ALL SELECT purchase_month, 'handover', approval >= 0, handover FROM spans
    UNION ALL SELECT purchase_month, 'delivery', approval >= 0 AND handover >= 0, delivery FROM spans
)
SELECT purchase_month, step, count(*) FILTER (entered) AS n_entered,
       count(*) FILTER (entered AND span >= 0) AS n_passed, n_passed / nullif(n_entered, 0) AS pass_rate,
       median(span / 3.6e9) FILTER (entered AND span >= 0) AS median_hours
FROM steps
GROUP BY purchase_month, step
