WITH RECURSIVE baskets AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL),
links AS MATERIALIZED (
    SELECT a.product_id, b.product_id AS neighbour,
           count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
), scores(iteration, product_id, n_products, n_neighbours, score) AS (
    SELECT 0, product_id, count(*) OVER (), count(*), 1 / count(*) OVER () FROM links GROUP BY product_id
    UNION ALL
    SELECT iteration + 1, neighbour, n_products, count(*), 0.15 / n_products + 0.85 * sum(score * share)
    FROM scores JOIN links USING (product_id)
    WHERE iteration < 10
    GROUP BY iteration, neighbour, n_products
)
SELECT product_id, n_neighbours, score FROM scores WHERE iteration = 10
