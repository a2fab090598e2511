WITH selling_days AS (
    SELECT seller_id, product_id, order_purchase_timestamp::DATE AS sale_date, min(price) AS lowest
    FROM order_items JOIN shop_orders USING (order_id)
    WHERE price > 0 AND seller_id IS NOT NULL AND product_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT seller_id, product_id, sale_date, lowest::DOUBLE AS price, lag(sale_date) OVER offer AS previous_date,
       (lag(lowest) OVER offer)::DOUBLE AS previous_price, price / previous_price AS change_ratio
FROM selling_days
WINDOW offer AS (PARTITION BY seller_id, product_id ORDER BY sale_date)
QUALIFY lowest <> lag(lowest) OVER offer
