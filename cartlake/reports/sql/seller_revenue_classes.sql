WITH ${items},
ranked AS (
    SELECT seller_id, sum(price) AS sold, row_number() OVER ranking AS position,
           sum(sum(price)) OVER ranking AS running, sum(sum(price)) OVER () AS total
    FROM items
    WHERE seller_id IS NOT NULL AND price > 0
    GROUP BY seller_id
    WINDOW ranking AS (ORDER BY sum(price) DESC, seller_id)
)
SELECT seller_id, sold::DOUBLE AS revenue, position, running::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (running - sold) * 100 < total * 80 THEN 'A'
            WHEN (running - sold) * 100 < total * 95 THEN 'B' ELSE 'C' END AS revenue_class
FROM ranked
