WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL)
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT *, n_both / n_a AS confidence, n_both * (SELECT count(DISTINCT order_id) FROM baskets) / (n_a * n_b) AS lift
FROM pairs
WHERE n_both >= 2
