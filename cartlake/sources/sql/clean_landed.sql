${landed_rows},
clean_items AS (
    SELECT order_id, product_id, seller_id, price, freight_value FROM landed_rows
    WHERE dataset = 'order_items' AND order_id IS NOT NULL AND order_item_id IS NOT NULL
      AND 'price' NOT IN misfits
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY file_id DESC) = 1
), clean_orders AS (
    SELECT order_id, customer_id, carrier, delivered >= purchased AS is_valid,
           CASE WHEN is_valid THEN delivered::DATE - purchased::DATE END AS lead_days,
           is_valid AND delivered::DATE > coalesce(quoted::DATE, purchased::DATE + 30) AS is_late
    FROM landed_rows
    WHERE dataset = 'orders' AND order_id IS NOT NULL
      AND NOT list_has_any(misfits, ['order_purchase_timestamp', 'order_delivered_customer_date',
                                     'order_estimated_delivery_date'])
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_id DESC) = 1
), clean_customers AS (
    SELECT customer_id, customer_unique_id FROM landed_rows
    WHERE dataset = 'customers' AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_id DESC) = 1
)
