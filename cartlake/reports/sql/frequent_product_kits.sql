WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL),
twos AS (
    SELECT a.order_id, [a.product_id, b.product_id] AS members
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= 3
), threes AS (
    SELECT order_id, k.members || [product_id] AS members
    FROM twos k JOIN baskets USING (order_id) WHERE product_id > k.members[-1]
    QUALIFY count(*) OVER (PARTITION BY k.members, product_id) >= 3
), fours AS (
    SELECT order_id, k.members || [product_id] AS members
    FROM threes k JOIN baskets USING (order_id) WHERE product_id > k.members[-1]
    QUALIFY count(*) OVER (PARTITION BY k.members, product_id) >= 3
)
SELECT array_to_string(members, ',') AS kit, len(members)::INT AS kit_size, count(*) AS n_orders
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY members
