WITH ${items},
${judged_orders},
months AS (
    SELECT seller_id, purchase_month, coalesce(sum(price), 0) AS sold
    FROM items JOIN judged_orders USING (order_id)
    WHERE seller_id IS NOT NULL AND purchase_month IS NOT NULL
    GROUP BY ALL
)
SELECT m.seller_id, m.purchase_month, m.sold::DOUBLE AS revenue,
       coalesce(p.sold, 0)::DOUBLE AS previous_revenue,
       CASE WHEN p.sold > 0 THEN revenue / previous_revenue END AS growth_ratio,
       (sum(m.sold) OVER (PARTITION BY m.seller_id ORDER BY m.purchase_month))::DOUBLE AS cumulative_revenue,
       rank() OVER (PARTITION BY m.purchase_month ORDER BY m.sold DESC) AS month_rank
FROM months m
LEFT JOIN months p ON p.seller_id = m.seller_id AND p.purchase_month = m.purchase_month - INTERVAL 1 MONTH
