WITH ${items}
SELECT order_id, order_item_id, product_id, seller_id, price::DOUBLE AS price,
       coalesce(freight_value, 0)::DOUBLE AS freight_value,
       coalesce(shipping_limit_date, latest) AS shipping_limit_date,
       concat_ws(',', CASE WHEN price IS NULL THEN 'missing_price' END,
                      CASE WHEN product_id IS NULL THEN 'missing_product_id' END,
                      CASE WHEN seller_id IS NULL THEN 'missing_seller_id' END) AS reasons,
       (i.freight_value IS NULL)::INT + (i.shipping_limit_date IS NULL AND latest IS NOT NULL)::INT AS n_defaults
FROM (SELECT *, max(shipping_limit_date) OVER (PARTITION BY order_id) AS latest FROM items) i
