-- The normal equations for weight (w) and the interstate flag (s), solved by Cramer's rule.
WITH ${items},
parcels AS (
    SELECT carrier, product_weight_g / 1000 AS w, (seller_state <> customer_state)::INT AS s,
           freight_value::DOUBLE AS y
    FROM items
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    JOIN shop_customers USING (customer_id) JOIN sellers USING (seller_id) JOIN products USING (product_id)
    WHERE y > 0 AND w > 0 AND s IS NOT NULL AND carrier IS NOT NULL
), fits AS (
    SELECT carrier, var_pop(w) * var_pop(s) - covar_pop(w, s) ^ 2 AS determinant,
           (covar_pop(w, y) * var_pop(s) - covar_pop(s, y) * covar_pop(w, s)) / determinant AS per_kg,
           (covar_pop(s, y) * var_pop(w) - covar_pop(w, y) * covar_pop(w, s)) / determinant AS interstate_fee,
           avg(y) - per_kg * avg(w) - interstate_fee * avg(s) AS base_fee
    FROM parcels
    GROUP BY carrier
    HAVING count(*) >= 30 AND determinant > 1e-12 * var_pop(w)
)
SELECT carrier, count(*) AS n_items, base_fee, per_kg, interstate_fee,
       sqrt(avg((y - base_fee - per_kg * w - interstate_fee * s) ^ 2)) AS rmse
FROM parcels LEFT JOIN fits USING (carrier)
GROUP BY ALL
