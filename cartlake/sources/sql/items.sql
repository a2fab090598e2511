items AS (SELECT DISTINCT * FROM order_items)
