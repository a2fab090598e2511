WITH ${items}
SELECT product_category_name,
       (row_number() OVER (category ORDER BY sum(price) DESC, product_id))::INT AS position,
       product_id, count(*) AS n_items, sum(price)::DOUBLE AS revenue,
       revenue / sum(sum(price)) OVER category AS revenue_share
FROM items JOIN products USING (product_id)
WHERE price > 0
GROUP BY product_category_name, product_id
WINDOW category AS (PARTITION BY product_category_name)
QUALIFY position <= 10
