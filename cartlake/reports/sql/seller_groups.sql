WITH RECURSIVE shipments AS (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL),
links AS MATERIALIZED (
    SELECT a.seller_id, b.seller_id AS other
    FROM shipments a JOIN shipments b ON a.order_id = b.order_id AND a.seller_id <> b.seller_id
    GROUP BY ALL
    HAVING count(*) >= 3
), reached(seller_id, origin) AS (
    SELECT seller_id, seller_id FROM shipments
    UNION
    SELECT other, origin FROM reached JOIN links USING (seller_id) WHERE origin < other
), members AS (SELECT seller_id, min(origin) AS group_id FROM reached GROUP BY ALL)
SELECT seller_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM links WHERE links.seller_id = members.seller_id) AS n_links
FROM members
