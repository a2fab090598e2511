WITH ${items},
sales AS (
    SELECT product_category_name, seller_id, sum(price) AS sold, count(DISTINCT order_id) AS n_orders,
           sum(sold) OVER category AS total, count(*) OVER category AS n_sellers
    FROM items JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id) JOIN products USING (product_id)
    WHERE year(order_purchase_timestamp) = 2022
      AND seller_id IS NOT NULL AND price IS NOT NULL AND product_category_name IS NOT NULL
    GROUP BY product_category_name, seller_id
    WINDOW category AS (PARTITION BY product_category_name)
)
SELECT product_category_name, seller_id, sold::DOUBLE AS revenue, n_orders,
       total::DOUBLE / n_sellers AS category_mean, n_sellers
FROM sales
WHERE sold * n_sellers > 2 * total
