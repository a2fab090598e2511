-- Each order once, with the verdict on its delivery.
judged_orders AS (
    SELECT *,
           date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
           coalesce(order_estimated_delivery_date::DATE, order_purchase_timestamp::DATE + 30) AS due_date,
           coalesce(order_delivered_customer_date >= order_purchase_timestamp, false) AS is_valid,
           CASE WHEN is_valid THEN order_delivered_customer_date::DATE - order_purchase_timestamp::DATE END AS lead_days,
           CASE WHEN is_valid THEN order_delivered_customer_date::DATE - due_date END AS delay_days,
           coalesce(delay_days > 0, false) AS is_late
    FROM (SELECT DISTINCT * FROM shop_orders)
)
