WITH ${items},
${judged_orders}
SELECT purchase_month, count(*) FILTER (landed_at < '2022-12-01') AS n_before,
       count(*) - n_before AS n_added, coalesce(sum(price), 0)::DOUBLE AS revenue,
       CASE WHEN n_before = 0 THEN 'created' WHEN n_added > 0 THEN 'updated' ELSE 'untouched' END AS action
FROM items LEFT JOIN judged_orders USING (order_id)
GROUP BY purchase_month
